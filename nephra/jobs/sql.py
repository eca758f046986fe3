"""DuckDB reference queries that define the expected output of the batch jobs for tests."""

from nephra.plans import sql as plans
from nephra.sources.deliveries import RESULT_COLUMNS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_RESULT_COLUMNS_SQL = ", ".join(RESULT_COLUMNS)

VALIDATED_DELIVERY_LINES = f"""
WITH cut AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
              [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END, '')
               FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},')] END AS fields
    FROM lab_csv_lines),
headers AS (
    SELECT file_id, fields AS names FROM cut
    WHERE line_no = 1 AND {" AND ".join(f"len([f FOR f IN fields IF f = '{name}']) = 1" for name in RESULT_COLUMNS)}),
named AS (
    SELECT *, {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in RESULT_COLUMNS)}
    FROM cut LEFT JOIN headers USING (file_id) WHERE line_no > 1)
SELECT *, CASE
    WHEN names IS NULL THEN 'header'
    WHEN fields IS NULL OR len(fields) <> len(names) THEN 'shape'
    WHEN regexp_full_match(labevent_id || '/' || subject_id || '/' || itemid || '/' || coalesce(hadm_id, '0'),
                           '([0-9]{{1,18}}/){{3}}[0-9]{{1,18}}') IS NOT TRUE THEN 'id'
    WHEN (strftime(try_strptime(charttime, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = charttime
          AND length(charttime) = 19 AND charttime >= '0001') IS NOT TRUE THEN 'time'
    WHEN NOT (regexp_full_match(valuenum, '{plans.NUMBER_PATTERN}') AND isfinite(try_cast(valuenum AS DOUBLE)))
        THEN 'number' END AS reason
FROM named
"""

LAB_CSV_QUARANTINE = f"""
SELECT file_id, line_no, reason, line_text FROM ({VALIDATED_DELIVERY_LINES}) WHERE reason IS NOT NULL
"""

_ACCEPTED_RECORDS = f"""
SELECT received_at, file_id, line_no, try_cast(labevent_id AS BIGINT) AS labevent_id,
       try_cast(subject_id AS BIGINT) AS subject_id, try_cast(hadm_id AS BIGINT) AS hadm_id,
       try_cast(itemid AS BIGINT) AS itemid, try_cast(charttime AS TIMESTAMP) AS charttime,
       try_cast(valuenum AS DOUBLE) AS valuenum, comments
FROM ({VALIDATED_DELIVERY_LINES}) WHERE reason IS NULL
"""

LAB_CSV_INGEST = f"SELECT * EXCLUDE (received_at) FROM ({_ACCEPTED_RECORDS})"

LATEST_DELIVERED_RESULTS = f"""
SELECT *, count(*) OVER (PARTITION BY labevent_id) AS n_versions FROM ({_ACCEPTED_RECORDS})
QUALIFY row_number() OVER (PARTITION BY labevent_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
"""

LAB_DELIVERY_UPSERT = f"""
WITH changes AS ({LATEST_DELIVERED_RESULTS})
SELECT {_RESULT_COLUMNS_SQL}, 'kept' AS origin FROM main.labevents WHERE labevent_id NOT IN (SELECT labevent_id FROM changes)
UNION ALL
SELECT {_RESULT_COLUMNS_SQL}, CASE WHEN labevent_id IN (SELECT labevent_id FROM main.labevents) THEN 'updated' ELSE 'inserted' END
FROM changes
"""

HOSPITAL_DATASET_REFRESH = f"""
WITH labevents AS MATERIALIZED ({LAB_DELIVERY_UPSERT}) SELECT * FROM ({plans.HOSPITAL_SAMPLES})
"""

ICU_DATASET_BACKFILL = f"""
SELECT s.*, year(intime)::INT AS intime_year FROM ({plans.ICU_SAMPLES}) s JOIN icustays USING (stay_id)
"""

EPISODE_TIME_SORT = """
SELECT stay_id, row_number() OVER in_order AS event_no, charttime, itemid, valuenum,
       (epoch_us(charttime) - epoch_us(lag(charttime) OVER in_order)) / 1e6 AS gap_seconds
FROM chartevents WINDOW in_order AS (PARTITION BY stay_id ORDER BY charttime, itemid, valuenum NULLS LAST)
"""
