"""Tests for running steps concurrently."""

from __future__ import annotations

import time
from functools import partial

import pytest

from repovitals.session import run_concurrently


def test_pending_steps_are_skipped_after_failure(spark):
    started_steps = []

    def run_step(index):
        started_steps.append(index)
        time.sleep(0.001)
        if index == 1:
            raise OSError("lost the connection")

    with pytest.raises(OSError, match="lost the connection"):
        run_concurrently(
            spark, [partial(run_step, index) for index in range(300)], limit=1
        )
    assert started_steps == [0, 1]
