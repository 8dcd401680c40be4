"""Hyperparameter search and feature selection using repeated cross-validation.

Each experiment takes the training rows of a stored or checkpointed feature table. Every fit and
AUC computation is a distributed job, and several experiments run concurrently. Only their results
are collected to the driver.
"""

from __future__ import annotations

import logging
import math
import random
import threading
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, cached_property, partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals import __version__
from repovitals.features.names import ALL_FEATURES, FEATURE_SETS, MODEL_FEATURES
from repovitals.model.boosting import FULL_CONFIG, Boosting, split_counts
from repovitals.model.ensemble import Ensemble
from repovitals.model.folds import Folds
from repovitals.model.matrix import SentinelValues
from repovitals.model.metrics import roc_auc
from repovitals.model.proposals import Guidance, sample_random_config
from repovitals.model.trial_log import Trial, TrialLog
from repovitals.operators.columns import create_literal_df, union_by_name
from repovitals.session import run_concurrently, get_int_setting, in_pool, total_cores
from repovitals.sources.schemas import require_columns
from repovitals.sources.storage import new_scratch_path

TRIALS, QUICK_TRIALS = 300, 4
TRIALS_SETTING = "spark.repovitals.search.trials"
# Each running experiment caches a binned copy of the training rows per fold.
CONCURRENT_EXPERIMENTS = 4
# A binned row takes about 300 bytes. Spilled rows are re-read for every level of every tree.
BINNED_ROWS_PER_CORE = 1_500_000
# Every tree level creates broadcasts, which Spark cleans up one at a time, scanning all remaining
# ones each time. With more fits on busy cores, cleanup lags and the backlog slows every later level.
CONCURRENT_FITS = 8

# Decides whether to save a trial's models, given the trials that completed before it.
ModelRetentionPolicy = Callable[[Trial, Sequence[Trial]], bool]

log = logging.getLogger(__name__)


class ExperimentResult(NamedTuple):
    """The scored row count, pooled out-of-fold AUC and, if requested, split counts per feature."""

    n_repos: int
    auc: float | None
    splits: Counter[str]


class SearchResult(NamedTuple):
    """All trials of a search, as a list and as a DataFrame, and the path to the best models."""

    trials: list[Trial]
    table: DataFrame
    models: str


@dataclass(frozen=True)
class Experiment:
    """The specification of a single cross-validation run."""

    features: Sequence[str]
    settings: Boosting
    folds: Folds
    count_splits: bool = False

    def run(self, train: DataFrame) -> ExperimentResult:
        """Fit and evaluate the fold models without retaining them."""
        ensemble = Ensemble.fit(train, self.features, self.settings, self.folds)
        metrics = roc_auc(ensemble.out_of_fold(train)).first()
        models_to_count = ensemble.models if self.count_splits else ()
        count_tasks = [
            partial(split_counts, train.sparkSession, model)
            for model in models_to_count
        ]
        splits_by_index = sum(
            run_concurrently(train.sparkSession, count_tasks), Counter()
        )
        splits_by_name = Counter(
            {self.features[index]: n for index, n in splits_by_index.items()}
        )
        return ExperimentResult(
            metrics.n_active + metrics.n_inactive, metrics.auc, splits_by_name
        )


def run_experiments(
    train: DataFrame, experiments: Sequence[Experiment]
) -> list[ExperimentResult]:
    """Run experiments concurrently and return their results in input order."""
    tasks = [partial(experiment.run, train) for experiment in experiments]
    return run_concurrently(train.sparkSession, tasks, CONCURRENT_EXPERIMENTS)


def sample_trial_configs(base: Boosting, trials: int, seed: int = 0) -> list[Boosting]:
    """Sample the random configs that :func:`tune` evaluates."""
    rng = random.Random(seed)
    return [sample_random_config(base, rng) for _ in range(trials)]


def min_informative_rounds(trials: int, seed: int = 0) -> int:
    """Return the fewest rounds at which the later trees together outweigh the first in every trial.

    The first tree has weight 1 regardless of the learning rate, so a search with fewer rounds
    mostly compares first trees.
    """
    min_learning_rate = min(
        settings.learning_rate
        for settings in sample_trial_configs(FULL_CONFIG, trials, seed)
    )
    return 2 + math.floor(1 / min_learning_rate)


def get_quick_search_config(spark: SparkSession) -> tuple[int, Boosting]:
    """Return the trial count (:data:`TRIALS_SETTING` or a small default) and a reduced-round config."""
    trials = get_int_setting(spark, TRIALS_SETTING, QUICK_TRIALS)
    return trials, replace(FULL_CONFIG, rounds=min_informative_rounds(trials))


@dataclass(frozen=True)
class Halving:
    """Successive halving (Jamieson and Talwalkar, 2016): only promising trials get the full budget.

    All trials start on the lowest of ``rungs``. The top 1 / ``factor`` are promoted to the next
    rung, with ``factor`` times the rounds. By default, 300 trials of 2,000 rounds become 300 of
    125, 75 of 500 and 19 of 2,000, under a fifth of the total rounds. A config that converges
    slowly may be pruned too early.
    """

    rungs: int = 3
    factor: int = 4

    def __post_init__(self) -> None:
        if self.rungs < 1 or self.factor < 2:
            raise ValueError("rungs must be at least 1 and factor at least 2")

    def rounds(self, max_rounds: int) -> list[int]:
        """Return the number of rounds for each rung, deduplicated and in ascending order."""
        return sorted(
            {math.ceil(max_rounds / self.factor**rung) for rung in range(self.rungs)}
        )

    def promoted(self, trials: Sequence[Trial]) -> list[Trial]:
        """Return the trials to promote to the next rung, always at least one."""
        ranked_trials = sorted(trials, key=lambda trial: trial.merit, reverse=True)
        return ranked_trials[: math.ceil(len(trials) / self.factor)]


class HyperparameterSearch:
    """A seeded random search over boosting configs that can be stopped, resumed and extended.

    Each trial is saved to ``folder`` on completion, along with its models if it is the best so far.
    Later runs reuse trials that have the same rows, features, folds and ``base``.
    All trials share one training matrix. Each running trial has its own scheduler pool, so its
    many short jobs do not queue behind those of another. On large tables, concurrency is reduced
    to stay within :data:`BINNED_ROWS_PER_CORE`, down to a single trial. Unless ``at_once`` is
    given, it is also limited by :data:`CONCURRENT_FITS`, provided that saturates the cores.

    With ``guidance``, later trials are sampled near the best earlier ones instead of uniformly.
    """

    def __init__(
        self,
        train: DataFrame,
        folder: str,
        base: Boosting = FULL_CONFIG,
        features: Sequence[str] = MODEL_FEATURES,
        folds: Folds = Folds(),
        seed: int = 0,
        guidance: Guidance | None = None,
    ) -> None:
        self._n_rows, digest = _count_and_digest(train, features)
        search_key = {
            "rows": digest,
            "features": list(features),
            "folds": asdict(folds),
            "seed": seed,
            "version": __version__,
        }
        if guidance:
            search_key["guidance"] = asdict(guidance)
        self.log = TrialLog(train.sparkSession, folder, search_key, base, self._n_rows)
        self._train = train
        self._seed = seed
        self._guidance = guidance
        self._unfitted = Ensemble((), tuple(features), folds, settings=self.log.base)

    def run(self, trials: int = TRIALS, at_once: int | None = None) -> list[Trial]:
        """Return the first ``trials`` trials in order, fitting only those not yet completed."""
        return self._explore(self.log, trials, _is_best_so_far, at_once)

    def run_halving(
        self,
        trials: int = TRIALS,
        halving: Halving = Halving(),
        at_once: int | None = None,
    ) -> list[list[Trial]]:
        """Run with :class:`Halving` and return the trials per rung. Resumes like :meth:`run`.

        Adding trials can change which reach the final rung, so all its trials keep their models.
        """
        first_rung_rounds, *later_rung_rounds = halving.rounds(self.log.base.rounds)

        def is_final_rung(trial: Trial, _: Sequence[Trial]) -> bool:
            return trial.settings.rounds == self.log.base.rounds

        rungs = [
            self._explore(
                self.log.at_rounds(first_rung_rounds), trials, is_final_rung, at_once
            )
        ]
        for rounds in later_rung_rounds:
            promoted_trials, rung_log = halving.promoted(rungs[-1]), self.log.at_rounds(
                rounds
            )
            configs = {
                trial.number: replace(trial.settings, rounds=rounds)
                for trial in promoted_trials
            }
            rungs.append(
                self._finish(
                    rung_log, rung_log.start_run, configs, is_final_rung, at_once
                )
            )
        return rungs

    def result(
        self, trials: int = TRIALS, halving: Halving | None = None
    ) -> SearchResult:
        """Run the search to completion, using ``halving`` if given, and return its results."""
        spark = self.log.spark
        if halving is None:
            completed = self.run(trials)
            models_path = self.log.models_path(get_best_trial(completed).number)
            return SearchResult(
                completed, build_trial_table(spark, completed), models_path
            )
        rungs = self.run_halving(trials, halving)
        models_path = self.log.at_rounds(self.log.base.rounds).models_path(
            get_best_trial(rungs[-1]).number
        )
        completed = [trial for rung in rungs for trial in rung]
        return SearchResult(completed, build_rung_table(spark, rungs), models_path)

    @cached_property
    def _rows(self) -> DataFrame:
        return self._unfitted.fitting_rows(self._train)

    def _trials_in_memory(self) -> int:
        """Return how many trials' binned rows fit in executor memory, with a minimum of one."""
        binned_rows_per_trial = max(1, self._n_rows * (self._unfitted.folds.count - 1))
        return max(
            1,
            BINNED_ROWS_PER_CORE * total_cores(self.log.spark) // binned_rows_per_trial,
        )

    def _trials_on_cores(self) -> int:
        """Return how many trials reach :data:`CONCURRENT_FITS`, or a few more if cores would be idle."""
        target_fits = max(
            CONCURRENT_FITS, total_cores(self.log.spark) / self.log.base.partitions
        )
        return min(
            CONCURRENT_EXPERIMENTS, math.ceil(target_fits / self._unfitted.folds.count)
        )

    def _explore(
        self,
        trial_log: TrialLog,
        trials: int,
        should_save_models: ModelRetentionPolicy,
        at_once: int | None,
    ) -> list[Trial]:
        """Run the random trials, followed by any guided trials in batches."""
        if trials < 1:
            raise ValueError(f"trials must be at least 1, not {trials}")
        run_batch = partial(self._finish, trial_log, cache(trial_log.start_run))
        n_random = (
            min(trials, self._guidance.blind_trials) if self._guidance else trials
        )
        configs = sample_trial_configs(trial_log.base, n_random, self._seed)
        completed = run_batch(
            dict(enumerate(configs, start=1)), should_save_models, at_once
        )
        while len(completed) < trials:
            batch = self._guidance.next_wave(completed, self._seed)[
                : trials - len(completed)
            ]
            completed += run_batch(
                dict(enumerate(batch, start=len(completed) + 1)),
                lambda trial, done: should_save_models(trial, [*completed, *done]),
                at_once,
            )
        return completed

    def _finish(
        self,
        trial_log: TrialLog,
        start_run: Callable[[], int],
        configs: Mapping[int, Boosting],
        should_save_models: ModelRetentionPolicy,
        at_once: int | None,
    ) -> list[Trial]:
        """Fit and save the configs missing from the log, and return all their trials in order."""
        saved_trials = filter(None, map(trial_log.get, configs))
        done = [
            trial for trial in saved_trials if trial.settings == configs[trial.number]
        ]
        log.info("%d of %d trials are finished already", len(done), len(configs))

        def run_trial(matrix_df: DataFrame, run_no: int, trial_no: int) -> None:
            with in_pool(matrix_df.sparkSession, threading.current_thread().name):
                ensemble = replace(
                    self._unfitted, settings=configs[trial_no]
                ).fitted_on(matrix_df)
                scores_df = ensemble.held_out_scores(matrix_df).withColumn(
                    "active", F.col("label") == 1
                )
                metrics = roc_auc(scores_df).first()
                n_repos = metrics.n_active + metrics.n_inactive
                trial = Trial(trial_no, configs[trial_no], n_repos, metrics.auc, run_no)
                trial_log.add(
                    trial, ensemble if should_save_models(trial, done) else None
                )
            done.append(trial)
            log.info("trial %d: AUC %s", trial_no, trial.auc)

        if pending := sorted(configs.keys() - {trial.number for trial in done}):
            task = partial(run_trial, self._rows, start_run())
            target_concurrency = self._trials_on_cores() if at_once is None else at_once
            at_once = min(target_concurrency, self._trials_in_memory())
            run_concurrently(
                trial_log.spark,
                [partial(task, trial_no) for trial_no in pending],
                at_once,
            )
        return sorted(done)


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest AUC, breaking ties by the lowest trial number."""
    return max(trials, key=lambda trial: trial.merit)


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its hyperparameters, AUC, ``run_no`` and an ``is_best`` flag.

    Hyperparameters use their conventional names. Spark's GBT has no minimum hessian and no bagging
    frequency (it resamples for every tree), so those two columns are null.
    """
    best_trial = get_best_trial(trials)
    rows = [
        (
            trial_no,
            settings.learning_rate,
            2**settings.max_depth,
            settings.min_rows_per_leaf,
            None,
            settings.row_fraction,
            None,
            settings.feature_fraction,
            n_repos,
            auc,
            trial_no == best_trial.number,
            run_no,
        )
        for trial_no, settings, n_repos, auc, run_no in trials
    ]
    schema = """trial int, learning_rate double, num_leaves int, min_data_in_leaf int,
        min_sum_hessian_in_leaf int, bagging_fraction double, bagging_freq int,
        feature_fraction double, n_repos bigint, auc double, is_best boolean, run_no int"""
    return create_literal_df(spark, schema, rows)


def build_rung_table(
    spark: SparkSession, rungs: Sequence[Sequence[Trial]]
) -> DataFrame:
    """Union each rung's :func:`build_trial_table`, adding ``rounds``. Flag only the final rung's best."""
    rung_dfs = (
        build_trial_table(spark, rung).withColumn(
            "rounds", F.lit(rung[0].settings.rounds)
        )
        for rung in rungs
    )
    is_final_rung = F.col("rounds") == rungs[-1][0].settings.rounds
    return union_by_name(rung_dfs).withColumn(
        "is_best", F.col("is_best") & is_final_rung
    )


def tune(
    train: DataFrame,
    trials: int = TRIALS,
    base: Boosting = FULL_CONFIG,
    features: Sequence[str] = MODEL_FEATURES,
    folds: Folds = Folds(),
    seed: int = 0,
    folder: str | None = None,
    halving: Halving | None = None,
    guidance: Guidance | None = None,
) -> DataFrame:
    """Run a :class:`HyperparameterSearch` and return its trial table. Set ``folder`` to allow resuming."""
    folder = folder or new_scratch_path(train.sparkSession, "search")
    return (
        HyperparameterSearch(train, folder, base, features, folds, seed, guidance)
        .result(trials, halving)
        .table
    )


def compare_feature_sets(
    train: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    settings: Boosting = FULL_CONFIG,
    folds: Folds = Folds(),
) -> DataFrame:
    """Return the AUC of each named feature set and its ``gain`` over the previous set."""
    experiments = [
        Experiment(features, settings, folds) for features in feature_sets.values()
    ]
    rows, previous_auc = [], None
    for name, result in zip(feature_sets, run_experiments(train, experiments)):
        gain = None if previous_auc is None else result.auc - previous_auc
        rows.append((name, len(feature_sets[name]), result.n_repos, result.auc, gain))
        previous_auc = result.auc
    schema = (
        "feature_set string, n_features int, n_repos bigint, auc double, gain double"
    )
    return create_literal_df(train.sparkSession, schema, rows)


def select_features(
    train: DataFrame,
    candidates: Sequence[str] = ALL_FEATURES,
    settings: Boosting = FULL_CONFIG,
    folds: Folds = Folds(),
    repeats: int = 2,
    keep: float = 0.5,
    tolerance: float = 0.002,
) -> DataFrame:
    """Find the smallest feature set within ``tolerance`` of the best AUC by backward elimination.

    Each step cross-validates the remaining features ``repeats`` times, on different folds, and
    retains the top ``keep`` fraction by split count. Once the mean AUC drops by more than the
    tolerance, a binary search covers the sizes between that set and the last acceptable one.

    Returns one row per candidate, with a ``selected`` flag and a rank (``place``) in reverse order
    of elimination. ``n_features`` and ``auc`` describe the smallest set it was evaluated in,
    ``importance`` is its split count in that set, and ``selected_auc`` is the selected set's AUC.
    """
    if not 0 < keep < 1:
        raise ValueError(f"keep must lie strictly between 0 and 1, not {keep}")
    fold_strategies = [
        replace(folds, seed=folds.seed + repeat) for repeat in range(repeats)
    ]
    ranking, size = list(candidates), len(candidates)
    n_selected, selected_auc, best_auc, feature_stats = size, None, 0.0, {}
    max_rejected_size = 0
    while size > max_rejected_size:
        subset = ranking[:size]
        results = run_experiments(
            train, [Experiment(subset, settings, f, True) for f in fold_strategies]
        )
        splits = sum((result.splits for result in results), Counter())
        auc = (
            None if results[0].auc is None else fmean(result.auc for result in results)
        )
        for name in subset:
            if name not in feature_stats or size < feature_stats[name][0]:
                feature_stats[name] = size, auc, splits[name]
        ranking[:size] = sorted(sorted(subset), key=splits.__getitem__, reverse=True)
        if auc is None:
            break
        if auc < best_auc - tolerance:
            max_rejected_size = size
        else:
            n_selected, selected_auc, best_auc = size, auc, max(best_auc, auc)
        size = (
            (max_rejected_size + n_selected) // 2
            if max_rejected_size
            else math.floor(size * keep)
        )

    rows = [
        (name, rank <= n_selected, rank, *feature_stats[name], selected_auc)
        for rank, name in enumerate(ranking, start=1)
    ]
    schema = """feature string, selected boolean, place int, n_features int, auc double,
        importance bigint, selected_auc double"""
    return create_literal_df(train.sparkSession, schema, rows)


def _is_best_so_far(trial: Trial, done: Sequence[Trial]) -> bool:
    """Compare against lower-numbered trials only, so the best of any first N trials keeps its models."""
    return all(
        trial.merit > other.merit for other in done if other.number < trial.number
    )


def _count_and_digest(train: DataFrame, features: Sequence[str]) -> tuple[int, str]:
    """Return the row count and a digest of the training data that is independent of row order."""
    require_columns("the feature table", train.columns, features)
    row_hash = F.xxhash64(
        "repo_id", "active", *map(SentinelValues().finite, features)
    ).cast("decimal(20)")
    n_rows, hash_sum = train.agg(F.count("*"), F.sum(row_hash)).first()
    return n_rows, f"{n_rows}:{hash_sum}"
