"""Schemas, paths, readers and writers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nephra.sources import files

SCHEMAS = {
    "patients": "subject_id bigint, gender string, anchor_age int, anchor_year int",
    "admissions": "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz",
    "diagnoses_icd": "subject_id bigint, hadm_id bigint, seq_num int, icd_code string, icd_version int",
    "labevents": (
        "labevent_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, "
        "storetime timestamp_ntz, value string, valuenum double, valueuom string, comments string"
    ),
    "icustays": (
        "stay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz, outtime timestamp_ntz, los double"
    ),
    "chartevents": (
        "stay_id bigint, charttime timestamp_ntz, storetime timestamp_ntz, itemid bigint, value string, "
        "valuenum double, valueuom string"
    ),
    "outputevents": "stay_id bigint, charttime timestamp_ntz, storetime timestamp_ntz, itemid bigint, value string",
    "inputevents": (
        "stay_id bigint, starttime timestamp_ntz, endtime timestamp_ntz, itemid bigint, amount double, "
        "amountuom string, rate double, totalamount double, patientweight double"
    ),
    "lab_csv_lines": "file_id bigint, line_no bigint, received_at timestamp_ntz, line_text string",
    "risk_scores": (
        "model_name string, subject_id bigint, hadm_id bigint, scored_at timestamp_ntz, probability double, outcome int"
    ),
    "tuning_trials": (
        "trial_id bigint, study_id bigint, learning_rate double, max_depth int, min_child_weight int, "
        "subsample double, colsample_bytree double, gamma double, tune_aucpr array<double>"
    ),
}

HOSPITAL_TABLES = ("patients", "admissions", "diagnoses_icd", "labevents")
ICU_TABLES = ("icustays", "chartevents", "outputevents", "inputevents")


def column_types(table: str) -> dict[str, str]:
    """Map a table's column names to their SQL types, in schema order."""
    return dict(field.split() for field in SCHEMAS[table].split(", "))


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a directory. Fail if the table is only partially written."""
    path = table_path(data_dir, table)
    if files.is_partially_written(spark, path):
        raise FileNotFoundError(f"{path} is half written; stage it again")
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def write_table(df: DataFrame, output_dir: str, table: str) -> DataFrame:
    """Overwrite ``<output_dir>/<table>.parquet`` and return a DataFrame backed by the written files."""
    path = table_path(output_dir, table)
    with files.rewriting(df.sparkSession, [path]):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files arriving in ``input_dir`` as a stream, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
