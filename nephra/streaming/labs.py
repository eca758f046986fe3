"""Streaming jobs over lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from nephra.functions.clock import interval
from nephra.functions.moments import Moments
from nephra.operators.joins import join_lookup
from nephra.plans import hospital
from nephra.plans.hospital import ADMISSION_KEYS, INSTANT_KEYS
from nephra.reports.injury import creatinine_alerts
from nephra.rules import HOSPITAL_RULES, HospitalRules
from nephra.session import cached, checkpoint
from nephra.sources import deliveries
from nephra.streaming.job import StreamJob, filter_changed_rows


class LabDeliveries(StreamJob):
    """Upsert the latest version of each lab result from a stream of numbered CSV lines, delivered as whole files.

    ``n_versions`` counts a result's accepted lines. Rejected lines go to the ``quarantine`` table.
    """

    feeds = ["lab_csv_lines"]
    keys = ["labevent_id"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = self._table("quarantine", ["file_id", "line_no"])

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(deliveries.parse_and_validate_lines(batch)) as parsed_lines:
            self.quarantine.merge(batch_id, deliveries.rejected(parsed_lines))
            versions = deliveries.accepted(parsed_lines).withColumn(
                "n_versions", lit(1)
            )
            if self.table.existed_before(batch_id):
                stored_versions = self.table.read(
                    as_of=batch_id - 1, only=versions.select(*self.keys).distinct()
                )
                versions = versions.unionByName(stored_versions)
            self.table.merge(
                batch_id,
                deliveries.get_latest_versions(
                    versions, F.sum("n_versions").alias("n_versions")
                ),
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("comments", "received_at", "line_no")


class CreatinineAlerts(StreamJob):
    """Maintain alerts for the admissions in ``cohort`` that have a creatinine event.

    A late result can lower an earlier minimum or win a tie-break, so it may add or retract alerts.
    Per-timestamp creatinine aggregates are kept in a state table, and each batch re-evaluates the
    admissions it affects.
    """

    feeds = ["labevents"]
    keys = ADMISSION_KEYS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cohort: DataFrame,
        rules: HospitalRules = HOSPITAL_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self._baselines = checkpoint(cohort.select(*ADMISSION_KEYS, "baseline_scr"))
        self._rules = rules
        self._instants = self._table("instants", INSTANT_KEYS)

    def prepare(self, labs: DataFrame) -> DataFrame:
        return hospital.filter_creatinine_results(
            hospital.filter_inpatient_labs(labs), self._rules
        ).select(*hospital.LAB_COLUMNS)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.sum("n_rows").alias("n_rows"),
            F.min("low").alias("low"),
            F.max("last").alias("last"),
        ]
        batch_aggregates = hospital.aggregate_creatinine_instants(batch, self._rules)
        instants = self._with_history(
            self._instants, batch_aggregates, batch_id, agg_exprs
        )
        self._instants.merge(batch_id, filter_changed_rows(instants))
        alerts = creatinine_alerts(
            hospital.flag_creatinine_events(self._baselines, instants, self._rules)
        )
        self.table.merge(
            batch_id, alerts, deletes=instants.select(*ADMISSION_KEYS).distinct()
        )


class LabFeatures(StreamJob):
    """Maintain each admission's lab features as of its latest measurement time.

    Panels older than an admission's current window are evicted, since they can never affect its features again.
    """

    feeds = ["labevents"]
    keys = ADMISSION_KEYS

    def __init__(
        self, spark: SparkSession, folder: str, rules: HospitalRules = HOSPITAL_RULES
    ) -> None:
        super().__init__(spark, folder)
        self._rules = rules
        self._panels = self._table("panels", INSTANT_KEYS)

    def prepare(self, labs: DataFrame) -> DataFrame:
        return hospital.filter_inpatient_labs(labs).select(*hospital.LAB_COLUMNS)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        pooled_moments = Moments.pool()
        agg_exprs = [
            F.sum("n_rows").alias("n_rows"),
            F.max("last").alias("last"),
            *pooled_moments.as_summary(),
        ]
        panels = self._with_history(
            self._panels,
            hospital.aggregate_lab_panels(batch, self._rules),
            batch_id,
            agg_exprs,
        )
        latest_times = panels.groupBy(*ADMISSION_KEYS).agg(
            F.max("charttime").alias("latest_time")
        )
        in_window = col("charttime") > col("latest_time") - interval(
            self._rules.feature_window
        )

        with cached(join_lookup(panels, latest_times, ADMISSION_KEYS)) as joined:
            active_panels = joined.filter(in_window)
            self._panels.merge(
                batch_id,
                filter_changed_rows(active_panels).drop("latest_time"),
                deletes=joined.filter(~in_window),
            )
            features = active_panels.groupBy(*ADMISSION_KEYS).agg(
                F.max("charttime").alias("charttime"),
                F.sum("n_rows").alias("n_rows"),
                expr(pooled_moments.mean).alias("feat_mean"),
                expr(pooled_moments.high).alias("feat_max"),
                expr(pooled_moments.std).alias("feat_std"),
                max_by("last.valuenum", "charttime").alias("curr_scr"),
            )
            self.table.merge(batch_id, features)
