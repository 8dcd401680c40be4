"""Tests for large CSV files that are compressed, inaccessible to PyArrow, or have malformed records."""

from __future__ import annotations

import bz2
import gzip
import random
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from repovitals.cli import main
from repovitals.plans import ingest
from repovitals.sources import record_index, unpacked
from repovitals.sources.csv import read_csv, read_records
from repovitals.sources.inputs import Inputs
from repovitals.sources.record_index import UnterminatedQuoteError
from repovitals.sources.schemas import EXPORT_SCHEMAS
from tests.samples import EDGE_CASE_TABLES
from tests.support import assert_rows_equal, configured
from tests.test_large_files import COLUMNS, write_csv_file

COMPRESSORS = {"gz": gzip.compress, "bz2": partial(bz2.compress, compresslevel=1)}


def write_compressed_copy(path, suffix):
    """Write a compressed copy of a file and return its path."""
    compressed_path = path.with_name(f"{path.name}.{suffix}")
    compressed_path.write_bytes(COMPRESSORS[suffix](path.read_bytes()))
    return str(compressed_path)


def with_max_partition_bytes(spark, max_bytes):
    return configured(spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)})


@pytest.fixture
def closed_to_pyarrow(monkeypatch):
    """Simulate storage that PyArrow cannot access because only Hadoop has the credentials."""

    def deny_access(uri):
        raise OSError(f"no access to {uri}")

    monkeypatch.setattr(record_index, "_opened", deny_access)


@pytest.mark.parametrize(
    ("suffix", "end"), [("gz", "\r\n"), ("bz2", "\n"), ("bz2", "\r\n")]
)
def test_compressed_file_is_parsed_in_parallel(
    spark, tmp_path, monkeypatch, suffix, end
):
    rng = random.Random(0)
    embedded_csv = "".join(f'"{rng.random()}","1","y"{end}' for _ in range(9000))
    texts = [None, "", " ", "\ufeff", "a\uffff\n\ufffe", "é🙂", embedded_csv]
    texts += map("".join, product('a ",\n\r\\#\x00', repeat=4))
    rng.shuffle(texts)
    rows = [(text, index, text) for index, text in enumerate(texts)]
    offsets = write_csv_file(tmp_path / "100% odd.csv", COLUMNS, rows, end)
    path = write_compressed_copy(tmp_path / "100% odd.csv", suffix)

    monkeypatch.setattr(unpacked, "CHUNK_BYTES", 997)
    with with_max_partition_bytes(spark, 40_000):
        records_df = read_records(spark, path, COLUMNS)
        actual = records_df.select(
            "record_no", "start_byte", "cells.*", F.spark_partition_id()
        ).collect()
    expected = [
        (n, offset, *row) for n, (offset, row) in enumerate(zip(offsets, rows), start=1)
    ]
    assert sorted(row[:-1] for row in actual) == expected
    assert len({row[-1] for row in actual}) > 4


@pytest.mark.usefixtures("closed_to_pyarrow")
@pytest.mark.parametrize("size", [2, 7, 1000])
def test_input_split_can_start_at_any_line(spark, tmp_path, size):
    content = '\ufeff"a",,n,b\r\n#x,0,1,"""\r\n"\r\n\r\n\r\n,1,,""\r\n é ,2,3,"\n\n"'
    (tmp_path / "t.csv").write_bytes(content.encode())
    with with_max_partition_bytes(spark, size):
        records_df = read_records(spark, f"{tmp_path}/t.csv", COLUMNS)
    expected = [
        (1, 10, "#x", 1, '"\r\n'),
        (2, 29, None, None, ""),
        (3, 37, " é ", 3, "\n\n"),
    ]
    assert_rows_equal(records_df.select("record_no", "start_byte", "cells.*"), expected)


def test_folder_allows_mixed_sizes_and_codecs_but_rejects_mismatched_headers(
    spark, tmp_path
):
    rng, folder = random.Random(1), tmp_path / "table"
    rows = [(f"one\n{rng.random()}", index, None) for index in range(1505)]
    folder.mkdir()
    for name, start in (
        ("a.csv.gz", 0),
        ("b.csv.bz2", 500),
        ("c.csv", 1000),
        ("d.csv.gz", 1500),
    ):
        write_csv_file(tmp_path / "plain", COLUMNS, rows[start : start + 500], "\n")
        compress = COMPRESSORS.get(name.rpartition(".")[2], bytes)
        (folder / name).write_bytes(compress((tmp_path / "plain").read_bytes()))
    with with_max_partition_bytes(spark, 4000):
        valid_df = read_csv(spark, str(folder), COLUMNS)
        write_csv_file(folder / "e.csv", ["b", "n", "a"], rows, "\n")
        mixed_headers_df = read_csv(spark, str(folder), COLUMNS)
    assert_rows_equal(valid_df, rows)
    with pytest.raises(Exception, match="e.csv does not begin with the header"):
        mixed_headers_df.collect()


def test_quote_in_unquoted_field_is_literal_and_truncated_file_raises(spark, tmp_path):
    # Both files are intentionally malformed.
    (tmp_path / "stray.csv").write_text('a,n,b\n"\n",1,\n5" disk,1,x\n')
    (tmp_path / "cut.csv").write_text('a,n,b\nx,1,"cut off')
    records_df = read_records(
        spark, write_compressed_copy(tmp_path / "stray.csv", "gz"), COLUMNS, 5
    )
    assert_rows_equal(
        records_df.select("start_byte", "cells.*"),
        [(6, "\n", 1, None), (13, '5" disk', 1, "x")],
    )
    with pytest.raises(UnterminatedQuoteError, match="ends inside"):
        read_records(
            spark, write_compressed_copy(tmp_path / "cut.csv", "gz"), COLUMNS, 5
        )


def test_header_only_file_returns_no_rows(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,n,b")
    assert (
        read_records(
            spark, write_compressed_copy(tmp_path / "t.csv", "bz2"), COLUMNS
        ).collect()
        == []
    )


def test_tolerant_load_quarantines_malformed_records(spark, odd_folder, tmp_path):
    valid_rows = list(EDGE_CASE_TABLES["commits"])
    # These records are intentionally malformed.
    malformed_rows = [
        valid_rows[0][:3],
        (*valid_rows[0], "extra"),
        (*valid_rows[0][:3], "east", *valid_rows[0][4:]),
    ]
    offsets = write_csv_file(
        tmp_path / "c.csv",
        EXPORT_SCHEMAS["commits"],
        [valid_rows[0], *malformed_rows, *valid_rows[1:]],
        "\n",
    )
    path = write_compressed_copy(tmp_path / "c.csv", "gz")
    output_dir = f"{tmp_path}/out"
    source_args = "--input", odd_folder, "--table", f"commits={path}"
    main(["load", "commits", *source_args, "--output", output_dir, "--tolerant"])

    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/commit_log").filter(
        "malformed"
    )
    assert_rows_equal(
        quarantine_df.select("record_no", "start_byte"), zip((2, 3, 4), offsets[1:])
    )
    csv_bytes = (tmp_path / "c.csv").read_bytes()
    assert all(
        csv_bytes.startswith(f"{row.record}\n".encode(), row.start_byte)
        for row in quarantine_df.collect()
    )

    commit_log_df = spark.read.parquet(f"{output_dir}/commit_log")
    assert_rows_equal(
        commit_log_df.filter("commit_sha IS NULL").select("damaged"), [(True,)] * 3
    )
    valid_df = commit_log_df.filter("commit_sha IS NOT NULL").drop(
        *ingest.POSITION_COLUMNS, "raw"
    )
    assert_rows_equal(
        valid_df, ingest.load_commit_log(Inputs(spark, odd_folder), f"{tmp_path}/other")
    )
