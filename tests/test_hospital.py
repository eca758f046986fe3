"""Tests for the hospital dataset, using six synthetic patients with hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace

import pytest

from nephra.plans import hospital, queries
from nephra.rules import HOSPITAL_RULES, LABEL
from nephra.sources.tables import HOSPITAL_TABLES, read_tables
from tests.support import at, collect_rows, write_tables

CREATININE, POTASSIUM = 50912, 50971
YEAR = 365 * 24


@pytest.fixture(scope="module")
def ward(tmp_path_factory):
    patients = [
        (1, "M", 60),
        (2, "F", 17),
        (3, "M", 70),
        (4, "F", 50),
        (5, "F", 50),
        (6, "M", 40),
    ]
    admissions = [
        (10, 1, 0),
        (20, 2, 0),
        (21, 2, YEAR),
        (30, 3, 0),
        (40, 4, 0),
        (50, 5, 0),
        (60, 6, 0),
    ]
    labs = [
        (1, None, CREATININE, at(days=-7, seconds=-1), 0.5),
        (1, None, CREATININE, at(days=-7), 1.0),
        (1, 10, CREATININE, at(6), 1.1),
        (1, 10, POTASSIUM, at(6), 4.0),
        (1, 10, POTASSIUM, at(18), 5.0),
        (1, 10, CREATININE, at(30), 1.4),
        (1, 10, CREATININE, at(54), 1.5),
        (1, 10, CREATININE, at(60), 35.0),
        (1, 10, CREATININE, at(126), 1.0),
        (2, 20, CREATININE, at(6), 0.7),
        (2, 21, CREATININE, at(YEAR + 6), 2.0),
        (2, 21, CREATININE, at(YEAR + 36), 2.4),
        (3, 30, CREATININE, at(6), 5.0),
        (4, None, CREATININE, at(-24), 0.1),
        (4, 40, CREATININE, at(6), 1.0),
        (5, 50, CREATININE, at(6), None),
        (5, 50, CREATININE, at(30), 1.0),
    ]
    lab_columns = (
        "labevent_id",
        "subject_id",
        "hadm_id",
        "itemid",
        "charttime",
        "valuenum",
    )
    return write_tables(
        tmp_path_factory.mktemp("ward"),
        patients=[
            dict(subject_id=p, gender=gender, anchor_age=age, anchor_year=2150)
            for p, gender, age in patients
        ],
        admissions=[
            dict(hadm_id=hadm_id, subject_id=p, admittime=at(hours))
            for hadm_id, p, hours in admissions
        ],
        diagnoses_icd=[
            dict(subject_id=p, icd_code=code)
            for p, code in [(1, "N184"), (3, "N186"), (3, "5856")]
        ],
        labevents=[
            dict(zip(lab_columns, (labevent_id, *lab)))
            for labevent_id, lab in enumerate(labs, start=1)
        ],
    )


def test_baseline_prefers_prior_week_without_fallback_for_invalid_values(spark, ward):
    baselines = collect_rows(
        queries.baseline_creatinine(spark, ward),
        "hadm_id",
        "baseline_scr",
        "baseline_source",
    )
    assert baselines == [
        (10, 1.0, "prior"),
        (20, 0.7, "first"),
        (21, 2.0, "first"),
        (30, 5.0, "first"),
    ]


def test_cohort_excludes_minors_and_end_stage_patients(spark, ward):
    assert collect_rows(queries.hospital_cohort(spark, ward), "hadm_id", "age") == [
        (10, 60),
        (21, 18),
    ]


def test_aki_detection_compares_unrounded_doubles(spark, ward):
    events = collect_rows(
        queries.creatinine_aki_events(spark, ward), "labevent_id", "aki_event"
    )
    assert events == [(3, 0), (6, 0), (7, 1), (8, 0), (9, 0), (11, 0), (12, 1)]


def test_labels_use_next_result_regardless_of_time_gap(spark, ward):
    labels = collect_rows(
        queries.hospital_aki_labels(spark, ward), "labevent_id", LABEL
    )
    assert labels == [(3, 0), (6, 1), (7, 1), (8, 0), (9, None), (11, 1), (12, None)]


def test_samples_have_expected_features_and_labels(spark, ward):
    columns = (
        "labevent_id",
        *hospital.LAB_FEATURES,
        "scr_ratio",
        "scr_delta",
        "gender",
        LABEL,
    )
    assert collect_rows(queries.hospital_samples(spark, ward), *columns) == [
        (3, 2.55, 4.0, 2.05061, 4.0, 4.0, 3.0, 1, 0),
        (4, 2.55, 4.0, 2.05061, 4.0, 4.0, 3.0, 1, 0),
        (5, 3.366667, 5.0, 2.025669, 5.0, 5.0, 4.0, 1, 1),
        (6, 3.2, 5.0, 2.545584, 1.4, 1.4, 0.4, 1, 1),
        (7, 1.5, 1.5, None, 1.5, 1.5, 0.5, 1, 1),
        (8, 1.5, 1.5, None, None, None, None, 1, 0),
        (11, 2.0, 2.0, None, 2.0, 1.0, 0.0, 0, 1),
    ]


def test_point_in_time_features_exclude_results_not_yet_stored(spark, tmp_path):
    results = [
        (0, at(0), 1),
        (2, at(5), 9),
        (4, None, 50),
        (5, at(6), 2),
        (24, at(20), None),
        (60, at(61), 3),
    ]
    labs = [
        dict(
            labevent_id=n,
            hadm_id=1,
            itemid=POTASSIUM,
            charttime=at(hours),
            storetime=storetime,
            valuenum=value,
        )
        for n, (hours, storetime, value) in enumerate(results)
    ]
    features = queries.as_known_lab_features(
        spark, write_tables(tmp_path, labevents=labs)
    )
    assert collect_rows(
        features,
        "labevent_id",
        "n_known",
        "n_pending",
        "feat_mean",
        "feat_max",
        "curr_scr",
    ) == [
        (0, 1, 0, 1.0, 1.0, 1.0),
        (1, 1, 1, 1.0, 1.0, 1.0),
        (2, 1, 2, 1.0, 1.0, 1.0),
        (3, 2, 2, 5.0, 9.0, 9.0),
        (4, 3, 1, 5.5, 9.0, None),
        (5, 0, 1, None, None, None),
    ]


def test_cohort_applies_custom_rules(spark, ward):
    rules = replace(HOSPITAL_RULES, adult_age=16, end_stage_codes=("N184",))
    cohort = hospital.cohort(*read_tables(spark, ward, *HOSPITAL_TABLES), rules)
    assert collect_rows(cohort, "hadm_id") == [(20,), (21,), (30,)]
