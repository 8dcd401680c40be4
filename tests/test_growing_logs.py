"""Tests for incremental loading of an append-only CSV export."""

from __future__ import annotations

import pytest

from repovitals.cli import main
from repovitals.plans import ingest
from repovitals.sources import files, record_index
from repovitals.sources.csv import read_new_records, read_records
from repovitals.sources.inputs import Inputs
from repovitals.sources.record_index import ReadCheckpoint
from repovitals.sources.schemas import EXPORT_SCHEMAS
from tests.samples import EDGE_CASE_TABLES
from tests.support import assert_rows_equal, collect_rows
from tests.test_large_files import COLUMNS, write_csv_file


@pytest.fixture
def export(tmp_path):
    """Write an issues export and return its path, raw bytes and record start offsets."""
    path = tmp_path / "issues.csv"
    offsets = write_csv_file(
        path, EXPORT_SCHEMAS["issues"], EDGE_CASE_TABLES["issues"], "\r\n"
    )
    return path, path.read_bytes(), offsets


def test_records_are_read_exactly_once_across_partial_writes(spark, tmp_path):
    chunks = [
        "\ufeffa,n,b\r\n",
        "x,1",
        ",y\r",
        '\n\r\n"two\r\n',
        'lines",2,"a"',
        '"b"\r\n\r',
        "\n",
    ]
    chunks += ['5" disk,3,\r\nz,4,\r\n', ""]
    path = tmp_path / "t.csv"
    checkpoint = ReadCheckpoint()
    batches = []
    for count in range(1, len(chunks) + 1):
        path.write_bytes("".join(chunks[:count]).encode())
        records_df, checkpoint = read_new_records(
            spark, str(path), COLUMNS, checkpoint, part_bytes=11
        )
        batches.append(collect_rows(records_df.drop("part_no")))
    assert list(map(len, batches)) == [0, 0, 0, 1, 0, 0, 1, 2, 0]
    assert sum(batches, []) == collect_rows(
        read_records(spark, str(path), COLUMNS).drop("part_no")
    )
    assert checkpoint[:2] == (path.stat().st_size, 5)


def test_failed_load_resumes_without_rescanning_loaded_bytes(
    spark, export, tmp_path, monkeypatch
):
    (path, content, offsets), output = export, f"{tmp_path}/out"
    path.write_bytes(content[: offsets[2] + 3])
    assert ingest.load_appended(spark, "issues", str(path), output).count() == 2

    def fail_write(*_):
        raise OSError("lost the connection")

    path.write_bytes(content[: offsets[4]])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_json", fail_write)
        ingest.load_appended(spark, "issues", str(path), output)

    original_scan = record_index._surveys
    scanned_ranges = []
    monkeypatch.setattr(
        record_index,
        "_surveys",
        lambda *args: scanned_ranges.extend(args[1]) or original_scan(*args),
    )
    path.write_bytes(content)
    source_args = "--input", str(tmp_path), "--format", "csv"
    for _ in range(2):
        main(["load", "issues", *source_args, "--output", output, "--appended"])
    assert [(span.start, span.stop) for span in scanned_ranges] == [
        (offsets[2], len(content))
    ]

    full_load_df = ingest.load_log_file(spark, "issues", str(path), f"{tmp_path}/whole")
    incremental_df = Inputs(spark, "", paths=ingest.get_loaded_log_paths(output)).log(
        "issues"
    )
    assert_rows_equal(incremental_df, full_load_df.select(*incremental_df.columns))
    quarantine_paths = (
        f"{tmp_path}/{name}/quarantine/issue_log" for name in ("out", "whole")
    )
    assert_rows_equal(
        *(spark.read.parquet(p).select("record_no", "record") for p in quarantine_paths)
    )


def test_incremental_load_rejects_rewritten_file_and_existing_full_load(
    spark, export, tmp_path
):
    (path, content, offsets), output = export, f"{tmp_path}/out"
    loaded_rows = collect_rows(ingest.load_appended(spark, "issues", str(path), output))
    for rewritten in (content[: offsets[-1]], content.replace(b"open", b"shut")):
        path.write_bytes(rewritten)
        with pytest.raises(ValueError, match="does not begin with"):
            ingest.load_appended(spark, "issues", str(path), output)
    path.write_bytes(content)
    assert_rows_equal(
        ingest.load_appended(spark, "issues", str(path), output), loaded_rows
    )

    ingest.load_log_file(spark, "issues", str(path), output)
    with pytest.raises(FileExistsError, match="as a whole"):
        ingest.load_appended(spark, "issues", str(path), output)
