"""Test random and Parzen-guided hyperparameter sampling on a synthetic AUC objective."""

from __future__ import annotations

from dataclasses import replace
from statistics import median

import pytest

from repovitals.model.boosting import FULL_CONFIG
from repovitals.model.proposals import SEARCH_SPACE, Guidance, ParamRange
from repovitals.model.search import sample_trial_configs
from repovitals.model.trial_log import Trial


def synthetic_auc(settings, optimum):
    normalised = (
        param_range.share_of(getattr(settings, name))
        for name, param_range in SEARCH_SPACE.items()
    )
    return (
        1
        - sum((value - target) ** 2 for value, target in zip(normalised, optimum)) / 10
    )


def run_guided_search(n_trials, optimum, seed, sampler=Guidance()):
    trials = []
    batch = sample_trial_configs(FULL_CONFIG, sampler.blind_trials, seed)
    while len(trials) < n_trials:
        numbered_configs = enumerate(batch, start=len(trials) + 1)
        trials += [
            Trial(number, config, 1, synthetic_auc(config, optimum), 1)
            for number, config in numbered_configs
        ]
        batch = sampler.next_wave(trials, seed)
    return trials


@pytest.mark.parametrize("peak", [(0.3, 0.5, 0.6, 0.8, 0.4), (1, 5 / 6, 0, 1, 0)])
def test_guided_search_outperforms_random_search_with_fewer_trials(peak):
    guided_aucs = [
        max(trial.auc for trial in run_guided_search(60, peak, seed))
        for seed in range(7)
    ]
    random_aucs = [
        max(
            synthetic_auc(config, peak)
            for config in sample_trial_configs(FULL_CONFIG, 300, seed)
        )
        for seed in range(7)
    ]
    assert median(guided_aucs) > median(random_aucs)


def test_guided_configs_are_unique_in_range_and_preserve_untuned_params():
    configs = [trial.settings for trial in run_guided_search(100, (1, 1, 0, 1, 0), 0)]
    assert len(set(configs)) == 100
    for name, (low, high) in SEARCH_SPACE.items():
        values = [getattr(config, name) for config in configs]
        assert low <= min(values) < max(values) <= high and set(map(type, values)) == {
            type(low)
        }
    assert {
        replace(config, **{name: getattr(FULL_CONFIG, name) for name in SEARCH_SPACE})
        for config in configs
    } == {FULL_CONFIG}


def test_next_batch_depends_on_seed_and_results_but_not_trial_order():
    trials = run_guided_search(20, [0.5] * 5, 0)
    propose_batch = Guidance().next_wave
    assert (
        propose_batch(trials)
        == propose_batch(trials[::-1])
        != propose_batch(trials, seed=1)
    )
    assert propose_batch(trials) != propose_batch(
        [trial._replace(auc=None) for trial in trials]
    )
    assert len(set(propose_batch(trials[:1]))) == Guidance.wave


def test_integer_param_range_uses_equal_width_intervals():
    depths = ParamRange(4, 6)
    assert [
        depths.value_at(fraction) for fraction in (0, 0.33, 0.34, 0.66, 0.67, 1)
    ] == [4, 4, 5, 5, 6, 6]
    assert [depths.value_at(depths.share_of(depth)) for depth in (4, 5, 6)] == [4, 5, 6]


@pytest.mark.parametrize("wrong", [{"blind_trials": 0}, {"wave": 0}, {"good_share": 1}])
def test_sampler_rejects_invalid_arguments(wrong):
    with pytest.raises(ValueError, match="must be"):
        Guidance(**wrong)
