"""Test every built-in query that has a SQL equivalent against DuckDB."""

from __future__ import annotations

from importlib.resources import files

import pytest

from repovitals.cli import QUERIES
from repovitals.queries import sql
from tests.support import assert_matches_sql, get_data_folder, write_exports

QUERIES_WITH_SQL = [
    name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()
]

EMPTY_INPUT_ROW_COUNTS = {
    "approx_frequent_values": 0,
    "approx_log_profile": 15,
    "approx_roc_auc": 1,
    "confusion_matrix": 4,
    "describe_repo_lists": 7,
    "equal_size_folds": 0,
    "feature_correlations": 325,
    "feature_table": 0,
    "fold_sizes": 4,
    "fork_families": 0,
    "join_coverage": 4,
    "label_balance": 0,
    "log_loss_and_error": 1,
    "roc_auc": 1,
    "roc_curve": 1,
    "score_histogram": 0,
    "single_feature_auc": 32,
    "split_drift": 25,
    "table_shapes": 7,
    "validate_inputs": 43,
    "write_submission": 0,
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_generated_data(spark, name):
    folder = get_data_folder("sf0.01")
    assert_matches_sql(QUERIES[name](spark, folder), folder, sql.load_statement(name))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), odd_folder, sql.load_statement(name)
    )


@pytest.mark.parametrize(("name", "n_rows"), EMPTY_INPUT_ROW_COUNTS.items())
def test_query_row_count_on_empty_exports(spark, empty_folder, name, n_rows):
    assert len(QUERIES[name](spark, empty_folder).collect()) == n_rows
