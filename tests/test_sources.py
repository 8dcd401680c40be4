"""Tests for reading exports and storing tables."""

from __future__ import annotations

import csv
import json
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from repovitals.operators.columns import create_literal_df
from repovitals.sources import files
from repovitals.sources.csv import read_csv, write_csv
from repovitals.sources.inputs import Inputs
from repovitals.sources.keyed_table import KeyedTable
from repovitals.sources.schemas import EXPORT_SCHEMAS, SchemaError
from repovitals.sources.storage import (
    REPLACED,
    recover_output,
    scratch_table,
    get_shared_folder,
    store,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_text(spark, tmp_path, record_end):
    texts = [
        None,
        "",
        " ",
        "null",
        "NA",
        "\\N",
        "007",
        '"',
        '""',
        '","',
        'a"',
        "a\\",
        '\\"',
        "#a",
    ]
    texts += [
        "\r",
        "\n",
        "a\r\nb",
        "a\n\n",
        "\t",
        "\x00",
        "\ufeff",
        "é🙂",
        "x" * 2_000_000,
    ]
    texts += map("".join, product('a ",\n\r\\#\x00', repeat=4))
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = create_literal_df(spark, "a string, n bigint, b string", rows).repartition(3)
    path = write_csv(df, str(tmp_path), "out")
    assert_rows_equal(read_csv(spark, path, dict(df.dtypes)), rows)

    with open(tmp_path / "other.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=record_end)
        writer.writerows([df.columns, *rows[2:]])
    assert_rows_equal(read_csv(spark, file.name, dict(df.dtypes)), rows[2:])


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "train_repos.csv").write_text(
        'active,,repo,owner,repo_id\nTrue,x,"",,007\n'
    )
    repos_df = Inputs(spark, str(tmp_path), "csv").as_given("train_repos")
    assert dict(repos_df.dtypes) == EXPORT_SCHEMAS["train_repos"]
    assert_rows_equal(
        repos_df.select(*EXPORT_SCHEMAS["train_repos"]), [("007", None, "", True)]
    )


def test_csv_missing_required_column_raises_schema_error(spark, tmp_path):
    (tmp_path / "test_repos.csv").write_text("repo_id,repo\n1,x\n")
    with pytest.raises(SchemaError, match="owner"):
        Inputs(spark, str(tmp_path), "csv")["test_repos"]


@pytest.mark.parametrize(
    "second_file", ["state,repo_id,pull_id\n1,r,2\n", "pull_id,repo_id,state\nx,r,s\n"]
)
def test_csv_read_fails_on_header_or_type_mismatch(spark, tmp_path, second_file):
    (tmp_path / "a.csv").write_text("pull_id,repo_id,state\n1,r,2\n2,r,3\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), EXPORT_SCHEMAS["pulls"]).collect()


def test_parquet_type_mismatch_or_missing_column_raises_schema_error(spark, tmp_path):
    pulls_df = create_literal_df(
        spark, "pull_id bigint, repo_id bigint, state string", [(1, 2, "open")]
    )
    store(pulls_df, str(tmp_path), "pulls.parquet")
    with pytest.raises(SchemaError, match="repo_id is bigint instead of string"):
        Inputs(spark, str(tmp_path))["pulls"]
    with pytest.raises(SchemaError, match="issue_id"):
        Inputs(spark, "", paths={"issues": f"{tmp_path}/pulls.parquet"})["issues"]


def test_store_replaces_previous_output_but_not_unrelated_files(spark, tmp_path):
    store(spark.range(5), str(tmp_path), "out")
    assert_rows_equal(store(spark.range(1), str(tmp_path), "out"), [(0,)])
    (backup_path,) = (tmp_path / REPLACED).glob("*/out")
    assert spark.read.parquet(str(backup_path)).count() == 5

    (tmp_path / "out" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        store(spark.range(1), str(tmp_path), "out")
    assert (tmp_path / "out" / "notes.txt").read_text() == "mine"


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    df = store(spark.range(3), str(tmp_path), "out")
    with pytest.raises(Exception, match="no luck"):
        store(
            df.selectExpr("bigint(raise_error('no luck')) AS id"), str(tmp_path), "out"
        )
    assert_rows_equal(store(df.filter("id > 0"), str(tmp_path), "out"), [(1,), (2,)])


def test_recovery_completes_overwrite_interrupted_between_renames(
    spark, tmp_path, monkeypatch
):
    original_move = files.move

    def move_backup_or_fail(spark, path, new_path):
        if REPLACED not in new_path:
            raise OSError("lost the connection")
        original_move(spark, path, new_path)

    store(spark.range(5), str(tmp_path), "out")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", move_backup_or_fail)
        store(spark.range(2), str(tmp_path), "out")
    assert spark.read.parquet(recover_output(spark, f"{tmp_path}/out")).count() == 2


def test_scratch_tables_are_written_to_shared_folder(spark):
    root = get_shared_folder(spark).removeprefix("file:")
    assert all(root in path for path in scratch_table(spark.range(3)).inputFiles())


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir(monkeypatch):
    checkpoint_dirs, cleanup_paths = [None], []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/house"}
    )
    monkeypatch.setattr(
        files, "discard_at_exit", lambda spark, path: cleanup_paths.append(path)
    )
    assert get_shared_folder(session).startswith("hdfs:/house/repovitals-")
    assert [get_shared_folder(session)] == cleanup_paths


def test_write_json_overwrites_entire_document(spark, tmp_path):
    path = f"{tmp_path}/new/document.json"
    assert files.read_json(spark, path) is None
    for document in ({"é": [1, 2, 3]}, {}):
        files.write_json(spark, path, document)
        assert files.read_json(spark, path) == document
    assert files.list_dir(spark, f"{tmp_path}/new") == ["document.json"]


def pairs(spark, *rows):
    return create_literal_df(spark, "key string, n bigint", rows)


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
    batches = {
        7: [("a", 1), (None, 1)],
        2: [("a", 2), ("b", 2)],
        9: [("b", None)],
        0: [("c", 4)],
    }
    expected = {}
    for batch_id, rows in batches.items():
        table.apply(pairs(spark, *rows), batch_id)
        expected.update(rows)
        assert_rows_equal(table.read(), expected.items())
    table.apply(pairs(spark, ("a", 99)), 7)
    assert_rows_equal(
        KeyedTable(spark, str(tmp_path), ["key"]).read(), expected.items()
    )
    assert not any(
        stale_dir in path
        for stale_dir in table.superseded()
        for path in table.read().inputFiles()
    )


def test_keyed_table_supports_aggregation_and_key_filters(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], [F.sum("n").alias("n")], max_parts=2
    )
    for batch_id in range(4):
        table.apply(pairs(spark, ("a", 1), ("b", batch_id)), batch_id)
    assert_rows_equal(table.read(only=lambda df: df.filter("key = 'b'")), [("b", 6)])


def test_keyed_table_compacts_only_full_buckets_and_merges_batch_ranges(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
    table.apply(pairs(spark, *((key, 0) for key in "abcdefgh")), 0)
    for batch_id in (2, 1):
        table.apply(pairs(spark, ("a", batch_id)), batch_id)
    (bucket,) = table.buckets_of(pairs(spark, ("a", 0)))
    assert table.superseded() == [
        f"{tmp_path}/part={part}/bucket={bucket}" for part in (0, 1)
    ]
    assert json.loads((tmp_path / "_manifest.json").read_text())["batches"] == [[0, 2]]
    assert_rows_equal(table.read(), [(key, int(key == "a")) for key in "abcdefgh"])


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.apply(pairs(spark, ("a", 1)), 0)
    store(pairs(spark, ("a", -1), ("z", -1)), str(tmp_path), "part=1")
    assert_rows_equal(table.read(), [("a", 1)])
    table.apply(pairs(spark, ("b", 2)), 1)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
