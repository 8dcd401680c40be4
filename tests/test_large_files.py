"""Tests for reading and writing a single CSV file in parallel."""

from __future__ import annotations

import gzip
import random
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from repovitals.plans import ingest, submission
from repovitals.sources import csv, files, record_index
from repovitals.sources.csv import read_csv, read_records, write_csv
from repovitals.sources.inputs import Inputs
from repovitals.sources.record_index import UnterminatedQuoteError, RecordIndex
from repovitals.sources.schemas import EXPORT_SCHEMAS
from tests.samples import EDGE_CASE_TABLES
from tests.support import assert_rows_equal, configured, get_executed_plan, collect_rows

COLUMNS = {"a": "string", "n": "bigint", "b": "string"}


def quoted(cells):
    fields = (
        "" if cell is None else '"' + str(cell).replace('"', '""') + '"'
        for cell in cells
    )
    return ",".join(fields)


def write_csv_file(path, header, rows, line_ending):
    """Write a CSV file and return the starting byte offset of each record."""
    lines = [
        (line + line_ending).encode() for line in (",".join(header), *map(quoted, rows))
    ]
    path.write_bytes(b"".join(lines))
    return list(accumulate(map(len, lines)))[:-1]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_parallel_read_of_large_file_preserves_rows(spark, tmp_path, monkeypatch, end):
    texts = [
        None,
        "",
        " ",
        "null",
        "\\N",
        "\ufeff",
        "\uffff",
        "a\uffff\n\ufffe",
        "é🙂",
        "#a",
    ]
    texts += [
        f'"x","1","y"{end}' * 5000,
        *map("".join, product('a ",\n\r\\#\x00', repeat=4)),
    ]
    random.Random(0).shuffle(texts)
    rows = [(text, number, text) for number, text in enumerate(texts)]
    path = tmp_path / "a 100% odd name.csv"
    offsets = write_csv_file(path, COLUMNS, rows, end)

    monkeypatch.setattr(record_index, "CHUNK_BYTES", 997)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        df = read_csv(spark, str(path), COLUMNS)
        records_df = read_records(spark, str(path), COLUMNS)
    assert collect_rows(df) == rows and "Exchange" not in get_executed_plan(df)
    assert df.select(F.spark_partition_id()).distinct().count() > 7
    assert collect_rows(records_df.select("record_no", "start_byte")) == list(
        enumerate(offsets, start=1)
    )
    byte_spans = (
        records_df.groupBy("part_no")
        .agg(F.max("start_byte") - F.min("start_byte"))
        .collect()
    )
    assert all(
        part_no == i and span < 20_000
        for i, (part_no, span) in enumerate(sorted(byte_spans))
    )


@pytest.mark.parametrize("part_bytes", [1, 7, 1000])
def test_split_can_start_at_any_byte_offset(spark, tmp_path, part_bytes):
    content = '\ufeff"a",,n,b\r\n#x,0,1,"""\r\n"\r\n\r\n\r\n,1,,""\r\n é ,2,3,"\n\n"'
    (tmp_path / "t.csv").write_bytes(content.encode())
    records_df = read_records(spark, f"{tmp_path}/t.csv", COLUMNS, part_bytes)
    assert collect_rows(records_df.select("record_no", "start_byte", "cells.*")) == [
        (1, 13, "#x", 1, '"\r\n'),
        (2, 32, None, None, ""),
        (3, 40, " é ", 3, "\n\n"),
    ]


def test_directory_read_splits_large_files_and_rejects_mismatched_headers(
    spark, tmp_path
):
    rows = [("one\ntwo", number, None) for number in range(1000)]
    for name, file_rows in (
        ("a 1%", rows[:500]),
        ("b", rows[500:995]),
        ("small", rows[995:]),
    ):
        write_csv_file(tmp_path / f"{name}.csv", COLUMNS, file_rows, "\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        df = read_csv(spark, str(tmp_path), COLUMNS)
        assert_rows_equal(df, rows)
        assert df.select(F.spark_partition_id()).distinct().count() == 3 + 3 + 1
        write_csv_file(tmp_path / "b.csv", ["b", "n", "a"], rows[500:995], "\n")
        with pytest.raises(Exception, match="header"):
            read_csv(spark, str(tmp_path), COLUMNS).collect()


@pytest.mark.parametrize("name", ["part-00000.txt", "000000_0", "export.CSV"])
def test_uncompressed_file_is_read_in_place_regardless_of_name(spark, tmp_path, name):
    rows = [
        ("one\r\ntwo", 1, None),
        (None, None, None),
        ("", 2, '"'),
        ("", 2, '"'),
    ] * 250
    write_csv_file(tmp_path / name, COLUMNS, rows, "\r\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        df = read_csv(spark, str(tmp_path), COLUMNS)
        assert_rows_equal(df, rows)
        plan = get_executed_plan(df)
    assert (
        "MapInArrow" in plan
        and "FileScan parquet" not in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "ending", ["gz", "bz2", "deflate", "lz4", "snappy", "zst", "GZIP", "zstd"]
)
def test_compressed_file_is_not_indexable(spark, tmp_path, ending):
    (tmp_path / f"part.txt.{ending}").touch()
    assert not record_index.is_indexable(spark, f"{tmp_path}/part.txt.{ending}")


def test_header_only_file_has_no_rows_and_modified_file_is_reindexed(spark, tmp_path):
    for content, expected in (("a,n,b", []), ("a,n,b\nx,1,y\n", [("x", 1, "y")])):
        (tmp_path / "t.csv").write_text(content)
        records_df = read_records(spark, f"{tmp_path}/t.csv", COLUMNS, 4)
        assert collect_rows(records_df.select("cells.*")) == expected


def test_stray_quote_is_literal_and_unterminated_quote_raises(spark, tmp_path):
    # stray.csv and cut.csv are intentionally malformed.
    (tmp_path / "stray.csv").write_text('a,n,b\n5" disk,1,x\n"y\n",2,z\n')
    (tmp_path / "cut.csv").write_text('a,n,b\nx,1,"cut off')
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(b"a,n,b\nx,1,y\n"))
    splits = RecordIndex.build(spark, [f"{tmp_path}/stray.csv"], 5).parts
    assert [(split.start, split.stop, split.first_record) for split in splits] == [
        (0, 18, 0),
        (18, 27, 2),
    ]
    with pytest.raises(UnterminatedQuoteError, match="ends inside"):
        RecordIndex.build(spark, [f"{tmp_path}/cut.csv"], 5)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10"}):
        stray_quote_df = read_csv(spark, f"{tmp_path}/stray.csv", COLUMNS)
        assert_rows_equal(stray_quote_df, [('5" disk', 1, "x"), ("y\n", 2, "z")])
        assert_rows_equal(
            read_csv(spark, f"{tmp_path}/t.csv.gz", COLUMNS), [("x", 1, "y")]
        )


@pytest.mark.parametrize("record", ["x,one,y", "x,1", "x,1,y,z"])
def test_malformed_record_fails_job(spark, tmp_path, record):
    (tmp_path / "t.csv").write_text(f"a,n,b\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_records(spark, f"{tmp_path}/t.csv", COLUMNS).collect()


@pytest.mark.parametrize(
    ("table", "load", "end"),
    [
        ("commits", ingest.load_commit_log, "\r\n"),
        ("issues", ingest.load_issue_log, "\n"),
    ],
)
def test_single_file_load_matches_standard_load_and_quarantines_corrupt_records(
    spark, odd_folder, tmp_path, table, load, end
):
    path = tmp_path / f"{table}.csv"
    write_csv_file(path, EXPORT_SCHEMAS[table], EDGE_CASE_TABLES[table], end)
    log_df = ingest.load_log_file(
        spark, table, str(path), f"{tmp_path}/out", part_bytes=100
    )
    assert_rows_equal(
        log_df.drop(*ingest.POSITION_COLUMNS),
        load(Inputs(spark, odd_folder), f"{tmp_path}/other"),
    )
    loaded_inputs = Inputs(
        spark, "", paths=ingest.get_loaded_log_paths(f"{tmp_path}/out")
    )
    assert loaded_inputs.log(table).count() == log_df.count()

    quarantined_rows = spark.read.parquet(
        f"{tmp_path}/out/quarantine/{ingest.LOG_SCHEMAS[table]}"
    ).collect()
    assert len(quarantined_rows) == log_df.filter("damaged").count() > 0
    for row in quarantined_rows:
        assert (
            row[: len(EXPORT_SCHEMAS[table])]
            == EDGE_CASE_TABLES[table][row.record_no - 1]
        )
        assert path.read_bytes()[row.start_byte :].startswith(
            (row.record + end).encode()
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [0, 5000])
def test_parallel_submission_write_is_byte_identical_to_single_task_write(
    spark, tmp_path, monkeypatch, count
):
    original_join_parts = csv.join_parts
    part_files = []

    def spy_join_parts(spark, folders, target):
        part_files.extend(
            name
            for name in files.list_dir(spark, folders[1])
            if name.startswith("part-")
        )
        original_join_parts(spark, folders, target)

    monkeypatch.setattr(csv, "join_parts", spy_join_parts)
    ids_df = spark.range(count, numPartitions=3)
    ids_df = ids_df.selectExpr("concat('\"é,\\n', hash(id), id) AS repo_id")
    template_df, scores_df = (
        ids_df.withColumn("pred", x) for x in (F.lit(0.5), F.hash("repo_id") / 7)
    )
    submission.write_submission(
        template_df, scores_df, f"{tmp_path}/a b", single_file=True
    )
    write_csv(scores_df.coalesce(1), str(tmp_path), "plain")
    (merged_file,), (expected_file,) = (
        (tmp_path / name).glob("*.csv") for name in ("a b/submission", "plain")
    )
    assert merged_file.read_bytes() == expected_file.read_bytes() and len(
        part_files
    ) == (8 if count else 1)
    assert_rows_equal(submission.read_submission(spark, f"{tmp_path}/a b"), scores_df)


def test_concatenate_files_preserves_input_order(spark, tmp_path):
    for name, content in (("a", "one"), ("b", ""), ("c", "two")):
        (tmp_path / name).write_text(content)
    files.concatenate_files(
        spark, [f"{tmp_path}/{name}" for name in "cba"], f"{tmp_path}/new/all"
    )
    assert (tmp_path / "new" / "all").read_text() == "twoone"
