"""Test that the temporal split joins only rows from the latest year."""

from __future__ import annotations

from datetime import datetime

from nephra.operators.splits import with_temporal_split
from nephra.session import checkpoint


def test_train_rows_are_read_without_a_join(spark, capsys):
    # Synthetic visits, each labeled with its expected split.
    train_time = datetime(2150, 6, 1)
    test_time = datetime(2151, 6, 1)
    visits = [
        (1, train_time, "train"),
        (1, test_time, "returning"),
        (1, None, "returning"),
        (2, test_time, "test"),
    ] * 2
    visits += [
        (None, train_time, "train"),
        (None, test_time, "test"),
        (3, None, "test"),
    ]
    visits_df = spark.createDataFrame(
        visits, "subject_id long, charttime timestamp_ntz, expected string"
    )
    split_df = with_temporal_split(checkpoint(visits_df))
    assert [row.split == row.expected for row in split_df.collect()] == [True] * len(
        visits
    )
    split_df.filter("split = 'train'").explain()
    assert "Join" not in capsys.readouterr().out
