"""Jobs that build the feature table and write it as ``features``, partitioned by split."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from repovitals.analysis.quality import validation_report
from repovitals.features.table import (
    assemble_features,
    changed_values,
    compute_features,
    id_buckets,
    build_aggregation_steps,
)
from repovitals.functions.times import Recency
from repovitals.plans.stages import Stages
from repovitals.session import run_concurrently
from repovitals.sources import files
from repovitals.sources.inputs import Inputs
from repovitals.sources.schemas import EXPORT_SCHEMAS
from repovitals.sources.storage import store

FEATURES_TABLE = "features"
_PREVIOUS_FEATURES_TABLE = "previous_features"


def validate_inputs(inputs: Inputs, output: str) -> DataFrame:
    """Write a ``validation`` report. Invalid rows are only counted; an invalid schema raises."""
    tables = dict(zip(EXPORT_SCHEMAS, inputs.read(*EXPORT_SCHEMAS)))
    return store(validation_report(tables).hint("rebalance"), output, "validation")


def build_features(
    inputs: Inputs, output: str, recency: Recency = Recency()
) -> DataFrame:
    """Build the full feature table, overwrite any existing one, and return the stored table."""
    return store(compute_features(inputs, recency), output, FEATURES_TABLE, ["split"])


def build_in_stages(
    inputs: Inputs, stage_store: Stages, recency: Recency = Recency()
) -> DataFrame:
    """Build the feature table from stored stages, recomputing only missing or stale ones.

    Rerun it to resume an interrupted build or to pick up changed exports. Stages that are joined
    by id share the same bucketing, so a reused stage is never shuffled.
    """
    steps = build_aggregation_steps(inputs, recency)
    buckets = stage_store.buckets(id_buckets(inputs))
    export_paths = [inputs.paths[table] for step in steps for table in step.tables]
    stage_paths = [stage_store.path(step.name) for step in steps]
    stage_store.list_together(
        [*export_paths, *stage_paths, stage_store.path(FEATURES_TABLE)]
    )
    aggregation_tasks = [
        partial(
            stage_store.table,
            step.name,
            step.compute,
            reads=[inputs.paths[table] for table in step.tables],
            settings=step.settings,
            buckets=buckets if step.key == "repo_id" else None,
        )
        for step in steps
    ]
    aggregated_dfs = run_concurrently(inputs.spark, aggregation_tasks)
    features_df = stage_store.table(
        FEATURES_TABLE,
        lambda: assemble_features(*aggregated_dfs),
        stage_paths,
        partition_by=["split"],
    )
    stage_store.report()
    return features_df


def refresh_features(
    inputs: Inputs, stage_store: Stages, recency: Recency = Recency()
) -> DataFrame:
    """Refresh a table built by :func:`build_in_stages` and write the diff as ``feature_changes``.

    The table is first snapshotted as ``previous_features``. Rerunning an interrupted refresh still
    compares against that snapshot, regardless of where it stopped.
    """
    spark = inputs.spark
    marker_path = f"{stage_store.folder}/refresh.json"
    snapshot_store = Stages(spark, stage_store.folder)
    if files.read_json(spark, marker_path) != "unfinished":
        snapshot_store.table(
            _PREVIOUS_FEATURES_TABLE,
            lambda: snapshot_store.stored(FEATURES_TABLE),
            [snapshot_store.path(FEATURES_TABLE)],
        )
        files.write_json(spark, marker_path, "unfinished")
    previous_df = snapshot_store.stored(_PREVIOUS_FEATURES_TABLE)
    current_df = build_in_stages(inputs, stage_store, recency)
    changes_df = store(
        changed_values(previous_df, current_df), stage_store.folder, "feature_changes"
    )
    files.write_json(spark, marker_path, "finished")
    return changes_df
