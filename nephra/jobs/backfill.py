"""Backfill the ICU dataset one year partition at a time, so a long run can be resumed or a single year rebuilt."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nephra.operators.joins import can_broadcast, build_key_filter
from nephra.plans import icu
from nephra.rules import ICU_RULES, LABEL, IcuRules
from nephra.session import checkpoint, create_scratch_dir
from nephra.sources import files
from nephra.sources.tables import ICU_TABLES, read_table, read_tables

log = logging.getLogger(__name__)

YEAR = "intime_year"


@dataclass(frozen=True)
class IcuBackfill:
    """Builds ICU samples from the tables in ``data_dir`` and writes them to ``folder``, partitioned by year.

    A stay and all its readings are assigned to the year it began, so no window is truncated at a year boundary.
    """

    spark: SparkSession
    data_dir: str
    folder: str
    rules: IcuRules = ICU_RULES

    def finished_years(self) -> list[int]:
        partition_names = (
            name
            for name in files.children(self.spark, self.folder)
            if name.startswith(f"{YEAR}=")
        )
        years = sorted(int(name.partition("=")[2]) for name in partition_names)
        return [
            year
            for year in years
            if files.read_completion_marker(self.spark, self._year_folder(year))
        ]

    def pending_years(self) -> list[int]:
        years = (
            read_table(self.spark, self.data_dir, "icustays")
            .select(F.year("intime"))
            .distinct()
            .collect()
        )
        return sorted({year for (year,) in years} - set(self.finished_years()))

    def resume(self, max_years: int | None = None) -> list[int]:
        """Build all pending years, or the earliest ``max_years`` of them, and return the years built."""
        return self.build(self.pending_years()[:max_years])

    def build(self, years: Sequence[int]) -> list[int]:
        """Build or overwrite the partitions for the given years, leaving all others unchanged."""
        if not years:
            return []
        stays, charts, outputs, inputs = read_tables(
            self.spark, self.data_dir, *ICU_TABLES
        )
        selected_stays = stays.withColumn(YEAR, F.year("intime")).filter(
            col(YEAR).isin(*years)
        )
        cohort = checkpoint(
            icu.cohort(selected_stays, inputs, self.rules).join(
                selected_stays.select(icu.STAY_KEY, YEAR), icu.STAY_KEY
            )
        )
        if can_broadcast(cohort.select(icu.STAY_KEY)):
            # Filter out other years' readings at scan time if possible; otherwise they are dropped after aggregation.
            charts, outputs = map(
                build_key_filter(cohort.select(icu.STAY_KEY)), (charts, outputs)
            )
        stay_hours = icu.aggregate_stay_hours(charts, outputs, self.rules).join(
            cohort.select(icu.STAY_KEY, YEAR), icu.STAY_KEY
        )
        if len(years) > 1:
            # Stage the hourly aggregates so the readings are scanned once and each year reads only its own partition.
            staging_path = f"{create_scratch_dir(self.spark, 'backfill')}/hours"
            stay_hours.write.partitionBy(YEAR).parquet(staging_path)
            stay_hours = self.spark.read.schema(stay_hours.schema).parquet(staging_path)

        for year in years:
            in_year = col(YEAR) == year
            path = self._year_folder(year)
            samples = icu.cohort_samples(
                cohort.filter(in_year),
                stay_hours.filter(in_year).drop(YEAR),
                self.rules,
            )
            files.mark_incomplete(self.spark, path)
            samples.write.mode("overwrite").parquet(path)
            files.mark_complete(self.spark, path)
            log.info("stored the stays of %d in %s", year, path)
        return list(years)

    def read(self) -> DataFrame:
        """Read the samples from all completed partitions, including the ``intime_year`` column."""
        features_ddl = ", ".join(
            f"{name} double" for name in icu.feature_names(self.rules)
        )
        schema = f"stay_id bigint, charttime timestamp_ntz, {features_ddl}, {LABEL} int, subject_id bigint, {YEAR} int"
        paths = [self._year_folder(year) for year in self.finished_years()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _year_folder(self, year: int) -> str:
        return f"{self.folder}/{YEAR}={year}"
