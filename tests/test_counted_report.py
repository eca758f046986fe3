"""Tests for building a model report from aggregated score counts, without retaining the scored samples."""

from __future__ import annotations

import pytest

from nephra.evaluation import decisions
from nephra.evaluation.scores import score_counts
from nephra.rules import DECISION_THRESHOLD
from tests.support import assert_same_rows


def test_confusion_matrix_from_counts_matches_row_level_result(spark):
    probabilities = [
        None,
        float("nan"),
        -0.1,
        0.0,
        0.2,
        0.2,
        DECISION_THRESHOLD,
        1.0,
        1.5,
    ]
    rows = [
        ("mixed", probability, outcome)
        for probability in probabilities
        for outcome in (None, 0, 0, 1, 2)
    ]
    rows += [("unjudged", 0.9, None), ("unjudged", None, 1), ("silent", 0.1, 0)]
    scores_df = spark.createDataFrame(
        rows, "model string, probability double, outcome int"
    )
    result_df = decisions.confusion_matrix_from_counts(
        score_counts(scores_df, ["model"]), ["model"]
    )
    assert_same_rows(
        result_df,
        decisions.compute_confusion_matrix(scores_df, ["model"]).drop("n_skipped"),
    )
