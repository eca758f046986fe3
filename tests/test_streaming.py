"""Test that each streaming job matches its batch query, even after a failure between write and commit."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nephra import cli
from nephra.evaluation.monitoring import aggregate_daily_activity
from nephra.evaluation.scores import with_decision
from nephra.jobs import sql as jobs_sql
from nephra.learning.model import BoostedModel, Tree
from nephra.plans import icu, queries, sql, steps
from nephra.reports.injury import creatinine_alerts
from nephra.sources.tables import read_table, stream_table, table_path
from nephra.streaming.bedside import IcuRiskScores, OliguriaAlerts, VitalWindows
from nephra.streaming.labs import CreatinineAlerts, LabDeliveries, LabFeatures
from nephra.streaming.scores import ScoreMonitor
from tests.support import make_arrow_table, assert_same_rows, at, collect_rows, run_sql


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Stream tables in three random micro-batches. The second is written, fails before Spark commits it, and is replayed."""

    def run_with_restart(job_class, *job_args, tables):
        rng = random.Random(3)
        for table in tables:
            arrow_table = pq.read_table(table_path(awkward_dir, table))
            batch_keys = (
                arrow_table["file_id"].to_numpy()
                if table == "lab_csv_lines"
                else rng.choices(range(3), k=arrow_table.num_rows)
            )
            (tmp_path / table).mkdir()
            for batch_index in range(3):
                pq.write_table(
                    arrow_table.filter(np.array(batch_keys) % 3 == batch_index),
                    tmp_path / table / f"{batch_index}.parquet",
                )
        streams = [
            stream_table(spark, str(tmp_path / table), table, files_per_batch=1)
            for table in tables
        ]
        applied_batch_ids = []

        class FailOnceJob(job_class):
            def apply_batch(self, batch_df, batch_id):
                super().apply_batch(batch_df, batch_id)
                applied_batch_ids.append(batch_id)
                if applied_batch_ids == [0, 1]:
                    raise InterruptedError

        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            FailOnceJob(spark, str(tmp_path / "job"), *job_args).catch_up(*streams)
        restarted_job = FailOnceJob(spark, str(tmp_path / "job"), *job_args)
        restarted_job.catch_up(*streams)
        assert applied_batch_ids == [0, 1, 1, 2]
        return restarted_job

    return run_with_restart


def deliver_batch(job, source_dir: Path, table: str, rows: list[dict]):
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )
    job.catch_up(stream_table(job.spark, str(source_dir), table))
    return job.read()


def test_lab_deliveries(replay, awkward_dir):
    job = replay(LabDeliveries, tables=["lab_csv_lines"])
    assert_same_rows(
        job.read(),
        run_sql(jobs_sql.LATEST_DELIVERED_RESULTS, awkward_dir).select(
            job.read().columns
        ),
    )
    assert_same_rows(
        job.quarantine.read(), run_sql(jobs_sql.LAB_CSV_QUARANTINE, awkward_dir)
    )


def test_creatinine_alerts(spark, replay, awkward_dir):
    job = replay(
        CreatinineAlerts,
        queries.hospital_cohort(spark, awkward_dir),
        tables=["labevents"],
    )
    assert_same_rows(
        job.read(),
        creatinine_alerts(queries.load_creatinine_events(spark, awkward_dir)),
    )


def test_lab_features(replay, awkward_dir):
    latest_features_sql = f"""SELECT DISTINCT * EXCLUDE (labevent_id) FROM ({sql.ROLLING_LAB_FEATURES})
                    QUALIFY charttime = max(charttime) OVER (PARTITION BY hadm_id)"""
    assert_same_rows(
        replay(LabFeatures, tables=["labevents"]).read().drop("n_rows"),
        run_sql(latest_features_sql, awkward_dir),
    )


def test_oliguria_alerts(spark, replay, awkward_dir):
    job = replay(
        OliguriaAlerts, steps.stay_weights(spark, awkward_dir), tables=["outputevents"]
    )
    alerts_sql = f"SELECT * FROM ({sql.build_oliguria_events_sql(sql.HOURLY_URINE_RATE)}) WHERE aki_event = 1"
    assert_same_rows(
        job.read(), run_sql(alerts_sql, awkward_dir).select(job.read().columns)
    )


def test_vital_windows(replay, awkward_dir):
    assert_same_rows(
        replay(VitalWindows, tables=["chartevents"]).read(),
        run_sql(sql.VITAL_WINDOWS, awkward_dir),
    )


def test_stored_vital_windows_are_shuffled_once_when_read(replay, capsys):
    replay(VitalWindows, tables=["chartevents"]).read().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_score_monitor(spark, replay, awkward_dir):
    job = replay(ScoreMonitor, tables=["risk_scores"])
    assert_same_rows(
        job.read(),
        aggregate_daily_activity(read_table(spark, awkward_dir, "risk_scores")),
    )


def test_icu_risk_scores(spark, replay, awkward_dir, tmp_path):
    low_urine_tree = Tree(
        1, [4, 0, 0], [0.8, 0, 0], [True] * 3, [1, 1, 2], [2, 1, 2], [0.0, 1.0, -1.0]
    )
    model = BoostedModel(tuple(icu.feature_names()), (low_urine_tree,))
    model_path = str(tmp_path / "model.json")
    model.save(spark, model_path)
    job = replay(
        IcuRiskScores,
        steps.stay_weights(spark, awkward_dir),
        model_path,
        tables=["chartevents", "outputevents"],
    )
    current_features_sql = f"""SELECT * FROM ({sql.ICU_FEATURES}) f WHERE charttime = (
        SELECT date_trunc('hour', max(charttime)) - INTERVAL 23 HOUR
        FROM ({sql.VITAL_READINGS}) WHERE stay_id = f.stay_id)"""
    features_df = spark.createDataFrame(
        run_sql(current_features_sql, awkward_dir),
        job.read().drop("probability", "predicted").schema,
    )
    assert not features_df.isEmpty()
    assert_same_rows(job.read(), with_decision(model.score(features_df)))


def test_late_results_add_and_retract_creatinine_alert(spark, tmp_path):
    job = CreatinineAlerts(
        spark,
        str(tmp_path / "job"),
        spark.createDataFrame([(1, 1.0)], ["hadm_id", "baseline_scr"]),
    )

    def ingest_and_get_alerts(
        labevent_id: int, hours: int, value: float
    ) -> list[tuple]:
        lab_result = dict(
            labevent_id=labevent_id,
            hadm_id=1,
            itemid=50912,
            charttime=at(hours),
            valuenum=value,
        )
        return collect_rows(
            deliver_batch(job, tmp_path / "feed", "labevents", [lab_result]),
            "first_alert_time",
            "peak_scr",
        )

    assert ingest_and_get_alerts(1, 30, 1.3) == []
    assert ingest_and_get_alerts(2, 0, 0.9) == [(at(30), 1.3)]
    assert ingest_and_get_alerts(3, 30, 1.0) == []


def test_late_reading_updates_and_deletes_oliguria_alerts(spark, tmp_path):
    job = OliguriaAlerts(
        spark,
        str(tmp_path / "job"),
        spark.createDataFrame([(1, 100.0)], ["stay_id", "weight"]),
    )

    def ingest_and_get_alerts(*readings: tuple[int, str]) -> list[tuple]:
        rows = [
            dict(stay_id=1, itemid=226901, charttime=at(hours), value=raw_value)
            for hours, raw_value in readings
        ]
        return collect_rows(
            deliver_batch(job, tmp_path / "feed", "outputevents", rows),
            "charttime",
            "uo_avg_6h",
            "n_hours",
        )

    assert ingest_and_get_alerts((3, "10"), (5, "10"), (6, "10")) == [
        (at(3), 0.1, 1),
        (at(5), 0.1, 2),
        (at(6), 0.1, 3),
    ]
    assert ingest_and_get_alerts((0, "100"), (4, "___")) == [
        (at(5), 0.4, 3),
        (at(6), 0.1, 3),
    ]


def test_single_stay_batch_reads_and_writes_only_its_bucket(spark, tmp_path):
    job = VitalWindows(spark, str(tmp_path / "job"))

    def make_readings(stay_ids, hours: int) -> list[dict]:
        return [
            dict(stay_id=stay_id, itemid=220045, charttime=at(hours), valuenum=80.0)
            for stay_id in stay_ids
        ]

    deliver_batch(job, tmp_path / "feed", "chartevents", make_readings(range(40), 0))
    deliver_batch(job, tmp_path / "feed", "chartevents", make_readings([7], 1))
    (bucket,) = (
        path.name for path in tmp_path.glob("job/result/*-changes/key_bucket=*")
    )
    other_bucket_files = [
        path
        for path in tmp_path.glob("job/result/*/*/*.parquet")
        if path.parent.name != bucket
    ]
    assert other_bucket_files
    for path in other_bucket_files:
        path.write_text("spoilt on purpose, so that any read of it fails")
    deliver_batch(job, tmp_path / "feed", "chartevents", make_readings([7], 2))
    assert {
        path.name for path in tmp_path.glob("job/result/*-changes/key_bucket=*")
    } == {bucket}
    assert (
        job.table.read(only=spark.range(7, 8).toDF("stay_id"))
        .agg({"hr_n": "max"})
        .first()[0]
        == 3
    )


def test_streaming_job_runs_from_cli(spark, awkward_dir, tmp_path):
    scores_df = read_table(spark, awkward_dir, "risk_scores")
    scores_df.write.parquet(str(tmp_path / "feeds" / "risk_scores"))
    cli.main(
        [
            "follow",
            "score_monitor",
            awkward_dir,
            str(tmp_path / "feeds"),
            str(tmp_path / "job"),
        ]
    )
    assert_same_rows(
        ScoreMonitor(spark, str(tmp_path / "job")).read(),
        aggregate_daily_activity(scores_df),
    )
