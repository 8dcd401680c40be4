"""Persist the completed trials of a hyperparameter search so it can resume after an interruption."""

from __future__ import annotations

import hashlib
import json
from contextlib import suppress
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from repovitals.model.boosting import Boosting
from repovitals.model.ensemble import Ensemble
from repovitals.sources import files


class Trial(NamedTuple):
    """A cross-validated config, its result, and the run (1-based) that completed it."""

    number: int
    settings: Boosting
    n_repos: int
    auc: float | None
    run_no: int

    @property
    def merit(self) -> tuple[float, int]:
        """Sort key where greater is better: higher AUC, with ties going to the earlier trial."""
        return self.auc or 0.0, -self.number


class TrialLog:
    """Store one JSON file per trial in a subdirectory of ``folder`` named by a hash of the search.

    ``search_key`` holds everything a trial's result depends on other than its config. Searches with
    a different key or ``base`` share no trials. Concurrent runs of a search are not supported.

    If ``base`` does not set the partition count per fit, it is derived from the session and
    ``n_rows``. The first run's value is persisted, so a search can resume on a resized cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        search_key: dict,
        base: Boosting,
        n_rows: int | None = None,
    ) -> None:
        self.spark = spark
        search_key = {**search_key, "base": asdict(base)}
        digest = hashlib.sha256(
            json.dumps(search_key, sort_keys=True).encode()
        ).hexdigest()
        self.folder = f"{folder.rstrip('/')}/{digest[:32]}"
        initial_state = {
            **search_key,
            "partitions": base.in_session(spark, n_rows).partitions,
            "runs": 0,
        }
        self._state = (
            files.read_json(spark, f"{self.folder}/search.json") or initial_state
        )
        self.base = replace(base, partitions=self._state["partitions"])

    def at_rounds(self, rounds: int) -> TrialLog:
        """Return a nested log for the same trials fitted with the given number of rounds."""
        return TrialLog(self.spark, self.folder, {}, replace(self.base, rounds=rounds))

    def start_run(self) -> int:
        """Record the start of a new run and return its number."""
        self._state["runs"] += 1
        files.write_json(self.spark, f"{self.folder}/search.json", self._state)
        return self._state["runs"]

    def get(self, trial_no: int) -> Trial | None:
        """Load a completed trial, or return None if its file is missing, truncated or corrupt."""
        with suppress(ValueError):
            if record := files.read_json(self.spark, self.path(trial_no)):
                return Trial(**{**record, "settings": Boosting(**record["settings"])})
        return None

    def add(self, trial: Trial, ensemble: Ensemble | None = None) -> None:
        """Save a trial, writing its models first if they are given."""
        if ensemble is not None:
            ensemble.save(self.spark, *self.models_path(trial.number).rsplit("/", 1))
        record = {**trial._asdict(), "settings": asdict(trial.settings)}
        files.write_json(self.spark, self.path(trial.number), record)

    def path(self, trial_no: int) -> str:
        """Return the path to a trial's JSON file."""
        return f"{self.folder}/trial-{trial_no:05d}.json"

    def models_path(self, trial_no: int) -> str:
        """Return the path to a trial's models, which exists only if they were saved."""
        return f"{self.folder}/models-{trial_no:05d}"
