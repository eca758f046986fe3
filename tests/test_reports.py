"""Test reports that have no exact SQL equivalent."""

from __future__ import annotations

import numpy as np
import pytest

from nephra.functions.clock import HOUR, to_time_bucket
from nephra.operators.hourly import HOUR_NO
from nephra.operators.splits import SPLITS, SplitRatios
from nephra.plans import sql as plans_sql
from nephra.reports import datasets, injury, quality, queries, sql
from nephra.rules import LABEL
from tests.support import assert_same_rows, at, collect_rows, run_sql

HOURLY_RATES_SCHEMA = "stay_id int, charttime timestamp_ntz, uo_rate double"


@pytest.mark.parametrize("folder", ["awkward_dir", "data_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    values_by_item = (
        run_sql(sql.MEASUREMENTS, folder)
        .to_pandas()
        .dropna(subset="valuenum")
        .groupby(quality.ITEM_KEYS)
        .valuenum
    )
    rows = queries.item_quantiles_approx(spark, folder).collect()
    assert len(rows) == len(values_by_item)
    for row in rows:
        values = np.sort(values_by_item.get_group(row[:2]))
        assert row.n_values == len(values)
        tolerance = 0.001 * len(values) + 1
        for quantile, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), row[3:]):
            min_rank = np.searchsorted(values, estimate) + 1
            max_rank = np.searchsorted(values, estimate, "right")
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_coverage_is_exact_within_sketch_capacity(spark, awkward_dir):
    assert_same_rows(
        queries.item_coverage_approx(spark, awkward_dir),
        run_sql(sql.EXACT_ITEM_COVERAGE, awkward_dir),
    )


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    measurements_df = spark.range(150_000).selectExpr(
        "'labevents' AS table_name",
        "1 AS itemid",
        "id % 100000 AS episode",
        "make_timestamp_ntz(2150 + int(id >= 75000), 1, 1, 0, 0, 0) AS charttime",
        "1D AS valuenum",
    )
    coverage, coverage_with_duplicates = (
        dict(
            quality.estimate_episode_coverage(df)
            .select("chart_year", "approx_episodes")
            .collect()
        )
        for df in (
            measurements_df,
            measurements_df.union(measurements_df).repartition(3),
        )
    )
    assert coverage == coverage_with_duplicates
    assert coverage == pytest.approx(
        {"2150": 75_000, "2151": 75_000, "all": 100_000}, rel=0.03
    )


def test_split_summary_matches_dataset_totals(spark, awkward_dir):
    summary_pdf = (
        queries.split_summary(spark, awkward_dir)
        .toPandas()
        .set_index(["dataset", "split"])
    )
    for dataset, statement in (
        ("hosp", plans_sql.HOSPITAL_SAMPLES),
        ("icu", plans_sql.ICU_SAMPLES),
    ):
        samples_pdf = run_sql(statement, awkward_dir).to_pandas()
        splits_pdf = summary_pdf.loc[dataset].loc[list(SPLITS)]
        assert tuple(splits_pdf.n_patients) == SplitRatios().sizes(
            samples_pdf.subject_id.nunique()
        )
        assert (
            set(splits_pdf.dataset_samples)
            == {splits_pdf.n_samples.sum()}
            == {len(samples_pdf)}
        )
        assert (
            set(splits_pdf.dataset_positive)
            == {splits_pdf.n_positive.sum()}
            == {samples_pdf[LABEL].sum()}
        )
        assert list(splits_pdf.negatives_per_positive) == pytest.approx(
            list(splits_pdf.n_samples / splits_pdf.n_positive - 1)
        )


def test_urine_stages_require_sustained_low_output(spark):
    # Each case pairs hourly rates (None for a missing reading) with the hour at which each stage is reached.
    cases = [
        ([0.4], []),
        ([0.4] * 5, []),
        ([0.4] * 6, [6]),
        ([0.4] * 7, [6]),
        ([0.0] * 7, [6]),
        ([0.5] * 30, []),
        ([0.0] * 11, [6]),
        ([0.4] * 12, [6, 12]),
        ([0.0] * 12, [6, 12, 12]),
        ([0.2] * 13, [6, 12]),
        ([0.2] * 23, [6, 12]),
        ([0.2] * 24, [6, 12, 24]),
        ([0.3] * 24, [6, 12]),
        ([0.0] * 5 + [0.6] + [0.0] * 5, []),
        ([0.0] * 8 + [0.1] + [0.0] * 12, [6, 12, 21]),
        ([0.4, 0.4, None, None, 0.4, 0.4], [6]),
        ([0.4] * 5 + [None] * 3 + [0.4] * 5, []),
    ]
    rows = [
        (stay_id, hour, rate)
        for stay_id, (rates, _) in enumerate(cases)
        for hour, rate in enumerate(rates, start=1)
    ]
    hourly_df = spark.createDataFrame(
        [(stay_id, at(hour), rate) for stay_id, hour, rate in rows], HOURLY_RATES_SCHEMA
    ).dropna()
    stages_df = injury.compute_urine_stages(
        hourly_df.withColumn(HOUR_NO, to_time_bucket("charttime", HOUR))
    )
    assert {
        stay_id: (max_stage, list(filter(None, onset_times)))
        for stay_id, max_stage, *onset_times in stages_df.collect()
    } == {
        stay_id: (len(onset_hours), list(map(at, onset_hours)))
        for stay_id, (_, onset_hours) in enumerate(cases)
        if onset_hours
    }


def test_creatinine_stages_match_hand_computed_values(spark):
    lab_results = [
        (1, 0, 1.99, 1.0, 1),
        (1, 1, 2.0, 1.0, 1),
        (1, 2, 3.0, 1.0, 1),
        (2, 0, 4.0, 3.0, 1),
        (3, 0, 5.0, 5.0, 0),
    ]
    rows = [
        (hadm_id, at(hours), *rest)
        for hadm_id, hours, *rest in [*lab_results, (4, 0, 3.99, 3.0, 1)]
    ]
    schema = "hadm_id int, charttime timestamp_ntz, curr_scr double, baseline_scr double, aki_event int"
    stages_df = injury.compute_creatinine_stages(spark.createDataFrame(rows, schema))
    expected = [
        (1, 3, at(0), at(1), at(2)),
        (2, 3, at(0), at(0), at(0)),
        (4, 1, at(0), None, None),
    ]
    assert collect_rows(stages_df, *stages_df.columns) == expected


def test_feature_drift_matches_hand_computed_values(spark):
    rows = [
        (at(), 1.0),
        (at(), 3.0),
        (at(), 5.0),
        *((at(days=800), value) for value in (4.0, 6.0, 8.0, None)),
    ]
    drift_df = datasets.compute_feature_drift(
        "made up", spark.createDataFrame(rows, "charttime timestamp_ntz, x double")
    )
    assert collect_rows(drift_df, "sample_year", "mean_shift", "missing_shift") == [
        (2150, None, None),
        (2152, 1.5, 0.25),
    ]
