"""Test the background reporting that scores checkpoints on the training set without blocking training."""

from __future__ import annotations

import threading

import pytest
from nephra.learning.boosting import Booster
from nephra.learning.matrix import training_set
from nephra.session import follow


def test_callback_error_propagates_and_stops_iteration(spark):
    items = iter(range(10))
    with pytest.raises(ZeroDivisionError):
        follow(spark, lambda item: 1 / item, items)
    assert next(items) == 2
