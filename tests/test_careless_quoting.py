"""Test reading large CSV files with deliberately malformed quoting or a truncated last record."""

from __future__ import annotations

import csv
import io
import random
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from repovitals.sources import record_index
from repovitals.sources.csv import read_csv, read_records
from tests.support import assert_rows_equal, collect_rows
from tests.test_large_files import COLUMNS
from tests.test_unpacked import with_max_partition_bytes, write_compressed_copy


def reference_record_offsets(text):
    """Yield each record's start offset in ASCII text, using the standard library's CSV reader."""
    line_offsets = [0, *accumulate(map(len, io.StringIO(text)))]
    reader = csv.reader(io.StringIO(text))
    line_index = 0
    for fields in reader:
        if fields:
            yield line_offsets[line_index]
        line_index = reader.line_num


@settings(deadline=None, max_examples=300)
@given(st.text('"""a,\n', max_size=60), st.integers(1, 20), st.integers(1, 8))
def test_record_offsets_match_sequential_reader_for_any_text_and_split_size(
    tmp_path_factory, body, split_bytes, chunk_bytes
):
    path = tmp_path_factory.getbasetemp() / "any.csv"
    text = f"h\n{body}"
    path.write_text(text)
    ranges = [
        record_index._ByteRange(
            path.as_uri(), start, min(start + split_bytes, len(text)), start == 0
        )
        for start in range(0, len(text), split_bytes)
    ]
    scan_results = (
        next(record_index._scan_range(ranges, chunk_bytes, n)).to_pylist()
        for n in range(len(ranges))
    )
    scan_rows = (
        Row(cases=[tuple(case.values()) for case in row["cases"]])
        for (row,) in scan_results
    )
    splits, *_ = record_index._build_splits(path.as_uri(), len(text), scan_rows)
    batches = (
        batch
        for n in range(len(splits))
        for batch in record_index._read(splits, b"h", chunk_bytes, n)
    )
    actual = [
        (row["record_no"], row["start_byte"])
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert actual == list(enumerate(reference_record_offsets(text)))[1:]


@pytest.mark.parametrize(
    ("suffix", "end"), [(None, "\n"), (None, "\r\n"), ("gz", "\n")]
)
def test_parallel_read_matches_single_task_with_malformed_quotes(
    spark, tmp_path, suffix, end
):
    malformed_fields = ["x" + "".join(chars) for chars in product('" a', repeat=4)]
    malformed_fields += [
        '"said "so" twice"',
        '"early"late',
        ' "indented"',
        "x" + '"' * 9001,
    ]
    valid_fields = ['"a,\n""b"",1,c\n"', '""', '"\n"', '","', '"""\r\n"""', ""]
    rng = random.Random(0)
    fields = [
        rng.choice(rng.choice([malformed_fields, valid_fields])) for _ in range(6000)
    ]
    lines = [f"{a},{n},{b}" for n, (a, b) in enumerate(zip(fields[::2], fields[1::2]))]
    for name, line_ending in (("lf.csv", "\n"), ("t.csv", end)):
        (tmp_path / name).write_text(
            line_ending.join(["a,n,b", *lines, ""]), newline=""
        )

    # With CRLF, Spark's built-in reader would keep the CR in a last field with malformed quoting.
    single_task_rows = collect_rows(read_csv(spark, f"{tmp_path}/lf.csv", COLUMNS))
    assert [row[1] for row in single_task_rows] == list(range(3000))
    path = (
        write_compressed_copy(tmp_path / "t.csv", suffix)
        if suffix
        else f"{tmp_path}/t.csv"
    )
    with with_max_partition_bytes(spark, 12_000):
        df = read_csv(spark, path, COLUMNS)
        actual = collect_rows(df.select("*", F.spark_partition_id()))
    assert_rows_equal([row[:-1] for row in actual], single_task_rows)
    assert len({row[-1] for row in actual}) > 4


@pytest.mark.parametrize("suffix", [None, "bz2"])
def test_unclosed_quote_corrupts_two_records_and_truncation_corrupts_one(
    spark, tmp_path, suffix
):
    lines = [
        "a,n,b",
        'p,1,"q"',
        'r,2,"lost',
        '"s",3,"t"',
        '"u\n",4,"v"',
        'w,5,"torn\nhere',
    ]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    path = (
        write_compressed_copy(tmp_path / "t.csv", suffix)
        if suffix
        else f"{tmp_path}/t.csv"
    )
    records = read_records(spark, path, COLUMNS, 9, tolerant=True)
    assert records.columns == ["record_no", "start_byte", "part_no", "record", "cells"]
    assert_rows_equal(
        records.select("record_no", "record", "cells.n"),
        [
            (1, lines[1], 1),
            (2, "\n".join(lines[2:4]), None),
            (3, lines[4], 4),
            (4, lines[5], None),
        ],
    )
