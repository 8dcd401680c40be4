"""Hyperparameter samplers for boosting: uniform random, or guided by the best trials so far."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist, fmean
from typing import NamedTuple

from repovitals.model.boosting import Boosting
from repovitals.model.trial_log import Trial

# Standard deviation of the Gaussian kernel for a single trial, as a fraction of each range.
_MAX_BANDWIDTH = 0.2


class ParamRange(NamedTuple):
    """The inclusive range of a hyperparameter. Values are integers if the bounds are."""

    low: float
    high: float

    def draw(self, rng: random.Random) -> float:
        """Sample a value uniformly from the range."""
        return rng.randint(*self) if self._is_whole else rng.uniform(*self)

    def share_of(self, value: float) -> float:
        """Normalize a value to [0, 1]. Integers map to the centers of equal-width bins."""
        return (value - self.low + self._is_whole / 2) / (
            self.high - self.low + self._is_whole
        )

    def value_at(self, fraction: float) -> float:
        """Map a normalized value back to the range; the inverse of :meth:`share_of`."""
        value = min(
            self.low + fraction * (self.high - self.low + self._is_whole), self.high
        )
        return math.floor(value) if self._is_whole else value

    @property
    def _is_whole(self) -> bool:
        return isinstance(self.low, int)


SEARCH_SPACE = {
    "learning_rate": ParamRange(0.01, 0.05),
    "max_depth": ParamRange(4, 6),
    "min_rows_per_leaf": ParamRange(5, 50),
    "row_fraction": ParamRange(0.1, 1.0),
    "feature_fraction": ParamRange(0.1, 1.0),
}


def sample_random_config(base: Boosting, rng: random.Random) -> Boosting:
    """Return ``base`` with its five tunable hyperparameters sampled from the search space."""
    return replace(
        base,
        **{name: param_range.draw(rng) for name, param_range in SEARCH_SPACE.items()},
    )


@dataclass(frozen=True)
class Guidance:
    """Sample trial configs using Parzen estimators (Bergstra et al., 2011).

    After ``blind_trials`` random trials, completed trials are split into the top ``good_share`` and
    the rest. Each proposal samples ``candidates`` points from the good trials' density and picks
    the one with the highest good-to-rest density ratio. Trials run concurrently in batches of size
    ``wave``. A batch depends only on the complete batches before it, so it is unaffected by
    interruptions or by the order in which trials finish.
    """

    blind_trials: int = 12
    wave: int = 4
    good_share: float = 0.15
    candidates: int = 24

    def __post_init__(self) -> None:
        if (
            min(self.blind_trials, self.wave, self.candidates) < 1
            or not 0 < self.good_share < 1
        ):
            raise ValueError(
                "the counts must be at least 1, and good_share between 0 and 1"
            )

    def next_wave(self, completed: Sequence[Trial], seed: int = 0) -> list[Boosting]:
        """Propose the next batch of configs. Completed trials without an AUC rank last."""
        ranked_configs = [
            trial.settings
            for trial in sorted(completed, key=lambda t: t.merit, reverse=True)
        ]
        n_good = math.ceil(self.good_share * len(ranked_configs))
        good_kde = _ParzenDensity(ranked_configs[:n_good])
        rest_kde = _ParzenDensity(ranked_configs[n_good:])
        rng = random.Random(f"{seed}:{len(completed)}")

        def propose_config() -> Boosting:
            candidates = (good_kde.draw(rng) for _ in range(self.candidates))
            best_point = max(
                candidates, key=lambda point: good_kde.at(point) / rest_kde.at(point)
            )
            values = map(ParamRange.value_at, SEARCH_SPACE.values(), best_point)
            return replace(ranked_configs[0], **dict(zip(SEARCH_SPACE, values)))

        return [propose_config() for _ in range(self.wave)]


class _ParzenDensity:
    """An equal-weight mixture of one Gaussian kernel per trial and a uniform prior.

    It is defined over the normalized search space. The prior gives every config a nonzero density.
    Kernel mass outside a range is reflected at the boundary.
    """

    def __init__(self, trials: Sequence[Boosting]) -> None:
        # Scott's rule: the bandwidth shrinks as the number of trials grows.
        bandwidth = _MAX_BANDWIDTH * max(len(trials), 1) ** (
            -1 / (len(SEARCH_SPACE) + 4)
        )
        self._bells = [
            [
                NormalDist(SEARCH_SPACE[name].share_of(getattr(trial, name)), bandwidth)
                for name in SEARCH_SPACE
            ]
            for trial in trials
        ]

    def draw(self, rng: random.Random) -> list[float]:
        if (kernel := rng.choice([*self._bells, None])) is None:
            return [rng.random() for _ in SEARCH_SPACE]
        return [
            abs(math.remainder(rng.gauss(dist.mean, dist.stdev), 2)) for dist in kernel
        ]

    def at(self, point: Sequence[float]) -> float:
        def reflected_pdf(dist: NormalDist, x: float) -> float:
            return dist.pdf(x) + dist.pdf(-x) + dist.pdf(2 - x)

        return fmean(
            [
                1.0,
                *(
                    math.prod(map(reflected_pdf, kernel, point))
                    for kernel in self._bells
                ),
            ]
        )
