"""Registry of the two labelled datasets, for jobs and reports that work with either."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nephra.plans import hospital, icu
from nephra.rules import LABEL
from nephra.sources.tables import HOSPITAL_TABLES, ICU_TABLES, read_tables

ID_COLUMNS = ("labevent_id", "hadm_id", "stay_id", "charttime", "subject_id")
_NON_FEATURE_COLUMNS = (
    *ID_COLUMNS,
    LABEL,
    "forward_label",
    "split",
    "fold",
    "intime_year",
)


@dataclass(frozen=True)
class Dataset:
    """A dataset's name, its source tables and the plan that joins them.

    ``episode`` is the admission or stay id column. The ``source`` column and the timestamp form a sample's unique key.
    """

    name: str
    episode: str
    source: str
    tables: tuple[str, ...]
    plan: Callable[..., DataFrame]

    def build(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.plan(*read_tables(spark, data_dir, *self.tables))


DATASETS = {
    "hosp": Dataset(
        "hosp", "hadm_id", "labevent_id", HOSPITAL_TABLES, hospital.samples
    ),
    "icu": Dataset("icu", "stay_id", "stay_id", ICU_TABLES, icu.samples),
}


def feature_columns(columns: Iterable[str]) -> list[str]:
    """Return the model input columns, excluding id, time, label and partition columns."""
    return [column for column in columns if column not in _NON_FEATURE_COLUMNS]
