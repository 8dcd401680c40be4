"""Test versioned table publishing and read consistency after interrupted runs."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest

from repovitals.features.names import TABLE_COLUMNS
from repovitals.features.repos import filter_train_split
from repovitals.model.boosting import QUICK_CONFIG
from repovitals.model.ensemble import Ensemble
from repovitals.model.folds import Folds
from repovitals.plans.publishing import publish_features, publish_scores
from repovitals.queries.sql import load_statement
from repovitals.sources import files
from repovitals.sources.inputs import Inputs
from repovitals.sources.published import PublishedTable
from repovitals.sources.storage import store
from tests.support import assert_matches_sql, assert_rows_equal, get_data_folder


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = PublishedTable(
        spark, f"{tmp_path}/a table", f"published_{uuid.uuid4().hex}"
    )
    yield versioned_table
    spark.sql(f"DROP VIEW IF EXISTS {versioned_table.name}")


def numbers(spark, n_rows):
    return lambda: spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, 'even', 'odd') AS kind", "id"
    )


def never():
    raise AssertionError("the rows were computed again")


@pytest.mark.parametrize(
    ("step", "by_folder", "by_name"),
    [
        ("rows", 3, 3),
        ("_schema.json", 3, 3),
        ("000002.json", 3, 3),
        ("ALTER VIEW", 5, 3),
    ],
)
def test_readers_see_complete_version_after_failure_at_any_step(
    spark, table, monkeypatch, step, by_folder, by_name
):
    def inject_failure(func):
        def wrapper(*args, **kwargs):
            if any(step in arg for arg in args if isinstance(arg, str)):
                raise OSError("lost the connection")
            return func(*args, **kwargs)

        return wrapper

    def build_failing_df():
        return numbers(spark, 5)().filter(
            "id < 4 OR raise_error('lost the connection')"
        )

    table.publish(numbers(spark, 3), "old", ["kind"])
    old_snapshot = table.read()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the connection"
    ):
        patch.setattr(files, "write_json", inject_failure(files.write_json))
        patch.setattr(spark, "sql", inject_failure(spark.sql))
        table.publish(
            build_failing_df if step == "rows" else numbers(spark, 5), "new", ["kind"]
        )
    assert PublishedTable(spark, table.folder).read().count() == by_folder
    assert spark.newSession().table(table.name).count() == by_name

    was_written = step in ("000002.json", "ALTER VIEW")
    assert (
        table.publish(
            never if was_written else numbers(spark, 5), "new", ["kind"]
        ).number
        == 2
    )
    assert_rows_equal(table.read(), numbers(spark, 5)())
    assert (
        spark.table(table.name).filter("kind = 'odd'").count() == 2
        and old_snapshot.count() == 3
    )


def test_time_travel_rollback_and_version_retention(spark, table):
    with pytest.raises(FileNotFoundError, match="no version"):
        table.read()
    first_version, empty_version = (
        table.publish(numbers(spark, n_rows), partition_by=["kind"])
        for n_rows in (3, 0)
    )
    assert table.read().collect() == spark.table(table.name).collect() == []
    assert table.read(first_version.number).count() == 3
    assert table.roll_back(1).number == 3 and spark.table(table.name).count() == 3
    assert table.superseded() == [f"{table.folder}/contents/{empty_version.content}"]
    assert table.superseded(keep=2) == []


def test_only_one_concurrent_publish_succeeds(spark, table, monkeypatch):
    table.publish(numbers(spark, 3))
    concurrent_writer = PublishedTable(spark, table.folder)
    monkeypatch.setattr(concurrent_writer, "numbers", list)
    with pytest.raises(Exception, match="already exists"):
        concurrent_writer.publish(numbers(spark, 5))
    assert table.numbers() == [1] and table.read().count() == 3


def test_publishes_new_version_only_when_exports_or_models_change(
    spark, table, tmp_path
):
    folder = get_data_folder("sf0.001")
    new_inputs = Inputs(spark, folder)
    store(new_inputs["commits"].filter("author_date < '2021'"), str(tmp_path), "older")
    old_inputs = Inputs(spark, folder, paths={"commits": f"{tmp_path}/older"})
    assert [publish_features(old_inputs, table).number for _ in range(2)] == [1, 1]

    settings = replace(QUICK_CONFIG, rounds=2, min_rows_per_leaf=3)
    ensemble = Ensemble.fit(
        filter_train_split(table.read()), settings=settings, folds=Folds(2)
    )
    models = ensemble.save(spark, str(tmp_path))
    versions = [
        publish_scores(inputs, models, table)
        for inputs in (old_inputs, new_inputs, new_inputs)
    ]
    assert [version.number for version in versions] == [2, 3, 3]
    features = table.read().select(*TABLE_COLUMNS)
    assert_matches_sql(features, folder, load_statement("feature_table"))
    expected = ensemble.score(features)
    assert_rows_equal(table.read().select(expected.columns), expected)
    assert (
        publish_scores(new_inputs, ensemble.save(spark, str(tmp_path)), table).number
        == 4
    )
