"""Jobs that refresh a published table of features, optionally with scores."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from repovitals import __version__
from repovitals.features.table import compute_features, build_aggregation_steps
from repovitals.functions.times import Recency
from repovitals.model.ensemble import Ensemble
from repovitals.plans.feature_build import build_in_stages
from repovitals.plans.stages import Stages
from repovitals.session import run_concurrently
from repovitals.sources import files
from repovitals.sources.inputs import Inputs
from repovitals.sources.published import PublishedTable, TableVersion
from repovitals.sources.storage import scratch_table


def publish_features(
    inputs: Inputs,
    table: PublishedTable,
    recency: Recency = Recency(),
    work: str | None = None,
) -> TableVersion:
    """Publish the feature table, partitioned by split, unless its source exports are unchanged.

    With a ``work`` directory, only the exports that have changed since the last run are read.
    """
    build_features = partial(_features, inputs, recency, work)
    return table.publish(
        build_features, _fingerprint_inputs(inputs, recency), ["split"]
    )


def publish_scores(
    inputs: Inputs,
    models_path: str,
    table: PublishedTable,
    recency: Recency = Recency(),
    work: str | None = None,
) -> TableVersion:
    """Like :func:`publish_features`, adding ``fold`` and ``pred`` from the models in ``models_path``.

    No models are trained. Features and scores are published in the same table version, so readers
    never see them come from different exports. Changing the models also creates a new version.
    """

    def build_scored_features() -> DataFrame:
        ensemble = Ensemble.load(inputs.spark, models_path)
        features = _features(inputs, recency, work)
        return ensemble.with_scores(features if work else scratch_table(features))

    return table.publish(
        build_scored_features,
        _fingerprint_inputs(inputs, recency, [models_path]),
        ["split"],
    )


def _features(inputs: Inputs, recency: Recency, work: str | None) -> DataFrame:
    if work:
        return build_in_stages(inputs, Stages(inputs.spark, work), recency)
    return compute_features(inputs, recency)


def _fingerprint_inputs(
    inputs: Inputs, recency: Recency, extra_paths: Sequence[str] = ()
) -> str:
    exports = sorted(
        {
            table
            for step in build_aggregation_steps(inputs, recency)
            for table in step.tables
        }
    )
    paths = [*map(inputs.paths.get, exports), *extra_paths]
    digest_tasks = [partial(files.listing_digest, inputs.spark, path) for path in paths]
    digests = run_concurrently(inputs.spark, digest_tasks)
    return hashlib.sha256(repr((digests, recency, __version__)).encode()).hexdigest()[
        :32
    ]
