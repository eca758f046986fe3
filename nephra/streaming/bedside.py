"""Streaming jobs over ICU chart events and fluid output events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from nephra.evaluation.scores import with_decision
from nephra.functions import clinical
from nephra.learning.model import BoostedModel
from nephra.operators.hourly import (
    HOUR_NO,
    hour_start,
    trailing_hours_window,
    explode_hopping_windows,
)
from nephra.plans import icu
from nephra.plans.icu import STAY_KEY, STAY_HOUR_KEYS
from nephra.rules import ICU_RULES, IcuRules
from nephra.session import checkpoint
from nephra.streaming.job import StreamJob, filter_changed_rows


class _HourlyJob(StreamJob):
    """Base class for jobs that store hourly sums per stay and look up body weight in ``weights``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: DataFrame,
        rules: IcuRules = ICU_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self._weights = checkpoint(weights.select(STAY_KEY, "weight"))
        self._rules = rules
        self._hours = self._table("hours", STAY_HOUR_KEYS)

    def _add_hours(self, batch_aggregates: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch's hourly sums to the state table and return all hourly rows of the affected stays."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in batch_aggregates.columns
            if name not in STAY_HOUR_KEYS
        ]
        hourly_sums = self._with_history(
            self._hours, batch_aggregates, batch_id, sum_exprs
        )
        self._hours.merge(batch_id, filter_changed_rows(hourly_sums))
        return hourly_sums


class OliguriaAlerts(_HourlyJob):
    """Maintain alerts for stay hours whose mean urine rate indicates acute kidney injury.

    Body weights come from ``icu.compute_stay_weights``, and hourly volumes are kept in a state table.
    Each reading, however late, triggers recomputation of its own hour and of the later hours whose rolling
    mean includes it. Alerts for those hours are inserted, updated or deleted.
    """

    feeds = ["outputevents"]
    keys = [STAY_KEY, "charttime"]

    def prepare(self, outputs: DataFrame) -> DataFrame:
        return outputs.select(STAY_KEY, "charttime", "itemid", "value")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        rules = self._rules
        hourly_sums = self._add_hours(
            icu.aggregate_hourly_output(batch, rules), batch_id
        )
        revised_hours = self._hold(
            icu.with_oliguria(icu.with_urine_rate(hourly_sums, self._weights), rules)
            .withColumn(
                "is_revised",
                F.max("is_changed").over(
                    trailing_hours_window(STAY_KEY, rules.oliguria_hours)
                ),
            )
            .filter("is_revised")
            .select(
                STAY_KEY,
                hour_start(),
                col("uo_avg").alias("uo_avg_6h"),
                "n_hours",
                "aki_event",
            )
        )
        alerts = revised_hours.filter("aki_event = 1").drop("aki_event")
        self.table.merge(
            batch_id, alerts, deletes=revised_hours.filter("aki_event = 0")
        )


class VitalWindows(StreamJob):
    """Maintain the count and mean of each vital sign over feature windows that start every hour.

    Each batch is aggregated by hour and added to the stored sums of the windows containing those hours.
    Windows that start before a vital sign's first reading are also stored, because a late reading can move
    that first hour earlier; ``read`` filters them out.
    """

    feeds = ["chartevents"]
    keys = STAY_HOUR_KEYS
    short_series = True

    def __init__(
        self, spark: SparkSession, folder: str, rules: IcuRules = ICU_RULES
    ) -> None:
        super().__init__(spark, folder)
        self._rules = rules

    def prepare(self, charts: DataFrame) -> DataFrame:
        return charts.filter(clinical.is_item(self._rules.vitals)).select(
            STAY_KEY, "charttime", "itemid", "valuenum"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        rules = self._rules
        vital_names = icu.vital_names(self._rules)
        first_hour_cols = {
            f"{name}_first": expr(f"IF({name}_n IS NULL, NULL, {HOUR_NO})")
            for name in vital_names
        }
        agg_exprs = [
            expr(f"{agg_func}({name}_{suffix}) AS {name}_{suffix}")
            for name in vital_names
            for agg_func, suffix in (("sum", "total"), ("sum", "n"), ("min", "first"))
        ]
        # Repartition by stay before exploding into windows to avoid shuffling the exploded rows.
        hourly_vitals = (
            icu.aggregate_hourly_vitals(batch, rules)
            .withColumns(first_hour_cols)
            .repartition(STAY_KEY)
        )
        batch_aggregates = (
            explode_hopping_windows(hourly_vitals, rules.feature_hours)
            .groupBy(*STAY_HOUR_KEYS)
            .agg(*agg_exprs)
        )
        self.table.merge(
            batch_id,
            filter_changed_rows(
                self._with_history(self.table, batch_aggregates, batch_id, agg_exprs)
            ),
        )

    def read(self) -> DataFrame:
        masked_counts = {}
        for name in icu.vital_names(self._rules):
            first_hour = F.min(f"{name}_first").over(Window.partitionBy(STAY_KEY))
            masked_counts[f"{name}_n"] = when(
                col(HOUR_NO) >= first_hour, col(f"{name}_n")
            )
        return icu.unpivot_vitals(
            self.table.read().withColumns(masked_counts), self._rules
        )


class IcuRiskScores(_HourlyJob):
    """Maintain each stay's current features and risk score from chart events, output events and a saved model.

    The current window ends at the stay's latest vital sign. Hourly sums of both streams are kept in a state
    table, and the stays affected by a micro-batch are rescored using the same plan as the batch dataset.
    """

    feeds = ["chartevents", "outputevents"]
    keys = [STAY_KEY]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: DataFrame,
        model_path: str,
        rules: IcuRules = ICU_RULES,
    ) -> None:
        super().__init__(spark, folder, weights, rules)
        self._model = BoostedModel.load(spark, model_path)

    def prepare(self, charts: DataFrame, outputs: DataFrame) -> DataFrame:
        common_cols = (STAY_KEY, "charttime", "itemid")
        vitals = charts.filter(clinical.is_item(self._rules.vitals)).selectExpr(
            *common_cols, "valuenum", "true AS is_chart"
        )
        return vitals.unionByName(
            outputs.selectExpr(*common_cols, "value", "false AS is_chart"),
            allowMissingColumns=True,
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        rules = self._rules
        batch_aggregates = icu.aggregate_stay_hours(
            batch.filter("is_chart"), batch.filter("NOT is_chart"), rules
        )
        hourly_sums = self._add_hours(batch_aggregates, batch_id)
        features = icu.compute_latest_features(
            icu.with_urine_rate(hourly_sums, self._weights), rules
        )
        self.table.merge(
            batch_id,
            with_decision(self._model.score(features)),
            deletes=hourly_sums.select(STAY_KEY).distinct(),
        )
