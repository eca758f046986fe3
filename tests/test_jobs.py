from __future__ import annotations

import csv
import gzip
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nephra import cli
from nephra.jobs import lab_updates, queries, sql
from nephra.jobs.backfill import IcuBackfill
from nephra.plans import sql as plans_sql
from nephra.sources.deliveries import RESULT_COLUMNS
from nephra.sources.keyed_table import KeyedTable
from nephra.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, export_raw, run_sql, write_csv


@pytest.fixture(scope="module")
def raw_dir(awkward_dir, tmp_path_factory):
    return export_raw(awkward_dir, tmp_path_factory.mktemp("raw"))


def get_modification_times(directory: Path, pattern: str) -> dict[Path, int]:
    mtimes = {path: path.stat().st_mtime_ns for path in directory.glob(pattern)}
    assert mtimes
    return mtimes


def stop(*args, **kwargs):
    raise InterruptedError


def make_corrupted_copy(raw_dir: str, target_dir: Path, table: str, column: str) -> str:
    """Copy the raw files, replace one value with unparseable text, and return the new directory."""
    (path,) = Path(shutil.copytree(raw_dir, target_dir)).glob(f"*/{table}.csv.gz")
    with gzip.open(path, "rt", encoding="utf-8", newline="") as stream:
        header, *rows = csv.reader(stream)
    rows[-1][header.index(column)] = "oops"
    write_csv(path, header, rows)
    return str(target_dir)


def test_backfill_resumes_and_reprocesses_individual_year_partitions(
    spark, awkward_dir, tmp_path
):
    backfill = IcuBackfill(spark, awkward_dir, str(tmp_path))
    assert backfill.read().isEmpty()
    cli.main(["backfill", awkward_dir, str(tmp_path), "--max-years", "1"])
    assert backfill.finished_years() == [2150]
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "intime_year=2151").mkdir()
    (tmp_path / "intime_year=2151" / "part-0.parquet").write_text("cut short")
    mtimes_2150 = get_modification_times(tmp_path, "intime_year=2150/*")
    assert backfill.resume() == [2151]
    assert get_modification_times(tmp_path, "intime_year=2150/*") == mtimes_2150

    mtimes_2151 = get_modification_times(tmp_path, "intime_year=2151/*")
    cli.main(["backfill", awkward_dir, str(tmp_path), "--redo", "2150"])
    assert get_modification_times(tmp_path, "intime_year=2150/*") != mtimes_2150
    assert get_modification_times(tmp_path, "intime_year=2151/*") == mtimes_2151
    assert_same_rows(backfill.read(), run_sql(sql.ICU_DATASET_BACKFILL, awkward_dir))


def test_delivery_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    labs = lab_updates.results_table(spark, str(tmp_path / "labs"))
    samples = lab_updates.samples_table(spark, str(tmp_path / "samples"))
    patient_tables = read_tables(
        spark, awkward_dir, "patients", "admissions", "diagnoses_icd"
    )
    csv_lines = read_table(spark, awkward_dir, "lab_csv_lines")
    lab_updates.initialize_labs(labs, read_table(spark, awkward_dir, "labevents"))
    lab_updates.upsert_deliveries(labs, csv_lines.filter("file_id > 1"))
    lab_updates.refresh_samples(samples, labs, *patient_tables)
    for delivery_filter in ("file_id = 1", "file_id = 1 AND line_no < 9"):
        lab_updates.upsert_deliveries(labs, csv_lines.filter(delivery_filter))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(lab_updates, "keep_keys", stop)
            lab_updates.refresh_samples(samples, labs, *patient_tables)
    lab_updates.refresh_samples(samples, labs, *patient_tables)

    assert_same_rows(
        labs.read().select(*RESULT_COLUMNS, "origin"),
        run_sql(sql.LAB_DELIVERY_UPSERT, awkward_dir),
    )
    assert_same_rows(samples.read(), run_sql(sql.HOSPITAL_DATASET_REFRESH, awkward_dir))
    assert (
        not samples.read()
        .join(samples.changed_keys(1, 3), "labevent_id", "left_anti")
        .isEmpty()
    )
    mtimes_before = get_modification_times(tmp_path, "samples/*/*")
    lab_updates.refresh_samples(samples, labs, *patient_tables)
    assert get_modification_times(tmp_path, "samples/*/*") == mtimes_before

    cli.main(["refresh", awkward_dir, str(tmp_path)])
    assert_same_rows(samples.read(), run_sql(sql.HOSPITAL_DATASET_REFRESH, awkward_dir))


def test_cli_writes_query_result_to_parquet(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "icu_cohort", awkward_dir, "--output-dir", str(tmp_path / "cohort")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "cohort")),
        run_sql(plans_sql.ICU_COHORT, awkward_dir),
    )


def test_initial_sample_load_reads_narrow_lab_copies(
    spark, awkward_dir, tmp_path, monkeypatch
):
    labs = lab_updates.results_table(spark, f"{tmp_path}/labs")
    samples = lab_updates.samples_table(spark, f"{tmp_path}/samples")
    lab_updates.initialize_labs(labs, read_table(spark, awkward_dir, "labevents"))
    input_files_by_table = {}
    original_replace = KeyedTable.replace

    def spy_replace(table, version, rows):
        input_files_by_table[table.folder] = rows.inputFiles()
        original_replace(table, version, rows)

    monkeypatch.setattr(KeyedTable, "replace", spy_replace)
    patient_tables = read_tables(
        spark, awkward_dir, "patients", "admissions", "diagnoses_icd"
    )
    lab_updates.refresh_samples(samples, labs, *patient_tables)
    stored_files = [
        path for path in input_files_by_table[samples.folder] if str(tmp_path) in path
    ]
    assert stored_files and all("/labs-by-" in path for path in stored_files)
    assert_same_rows(samples.read(), run_sql(plans_sql.HOSPITAL_SAMPLES, awkward_dir))
