"""Reference implementations of the datasets in DuckDB SQL, used to compute expected results in tests.

The queries favour clarity over performance: window frames use self-joins or windows over the full series.
"""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

BASELINE_CANDIDATES = """
SELECT a.hadm_id, a.subject_id,
       min(l.valuenum) FILTER (l.charttime BETWEEN a.admittime - INTERVAL 7 DAY AND a.admittime) AS prior_scr,
       min(l.charttime) FILTER (l.charttime >= a.admittime) AS first_time,
       first(l.valuenum ORDER BY l.charttime, l.labevent_id) FILTER (l.charttime >= a.admittime) AS first_scr
FROM admissions a LEFT JOIN labevents l ON l.subject_id = a.subject_id AND l.itemid = 50912
GROUP BY ALL
"""

BASELINE_CREATININE = f"""
SELECT hadm_id, subject_id, coalesce(prior_scr, first_scr) AS baseline_scr,
       CASE WHEN prior_scr IS NULL THEN 'first' ELSE 'prior' END AS baseline_source
FROM ({BASELINE_CANDIDATES})
WHERE coalesce(prior_scr, first_scr) BETWEEN 0.2::DOUBLE AND 30
"""

ADMISSION_DEMOGRAPHICS = """
SELECT hadm_id, subject_id, admittime, (anchor_age + year(admittime) - anchor_year)::INT AS age, gender
FROM admissions JOIN patients USING (subject_id)
"""

END_STAGE_PATIENTS = """
SELECT DISTINCT subject_id FROM diagnoses_icd WHERE icd_code IN ('5855', '5856', 'N185', 'N186')
"""

HOSPITAL_COHORT = f"""
SELECT a.*, b.baseline_scr
FROM ({ADMISSION_DEMOGRAPHICS}) a JOIN ({BASELINE_CREATININE}) b USING (hadm_id)
WHERE age >= 18 AND a.subject_id NOT IN ({END_STAGE_PATIENTS})
"""

CLEAN_LAB_EVENTS = """
SELECT labevent_id, subject_id, hadm_id, itemid, charttime,
       CASE WHEN NOT was_masked THEN valuenum END AS valuenum, was_masked
FROM (SELECT *, coalesce(itemid = 50912 AND (valuenum <= 0 OR valuenum > 30), false) AS was_masked FROM labevents)
"""

CREATININE_AKI_EVENTS = f"""
WITH scr AS (SELECT * FROM ({CLEAN_LAB_EVENTS}) WHERE itemid = 50912),
framed AS (
    SELECT a.labevent_id, a.hadm_id, a.charttime, min(b.valuenum) AS min_scr_48h,
           last(b.valuenum ORDER BY b.charttime, b.labevent_id) AS curr_scr
    FROM scr a JOIN scr b
      ON a.hadm_id = b.hadm_id AND b.charttime > a.charttime - INTERVAL 48 HOUR AND b.charttime <= a.charttime
    GROUP BY ALL)
SELECT framed.*, baseline_scr,
       CASE WHEN curr_scr >= min_scr_48h + 0.3::DOUBLE OR curr_scr >= baseline_scr * 1.5::DOUBLE
            THEN 1 ELSE 0 END AS aki_event
FROM framed JOIN ({HOSPITAL_COHORT}) USING (hadm_id)
"""

HOSPITAL_AKI_LABELS = f"""
WITH judged AS ({CREATININE_AKI_EVENTS}),
recent AS (
    SELECT a.labevent_id, a.hadm_id, a.charttime, max(b.aki_event) AS recent_aki
    FROM judged a JOIN judged b
      ON a.hadm_id = b.hadm_id AND b.charttime > a.charttime - INTERVAL 24 HOUR AND b.charttime <= a.charttime
    GROUP BY ALL)
SELECT *, lead(recent_aki) OVER (PARTITION BY hadm_id ORDER BY charttime, labevent_id) AS future_aki_label
FROM recent
"""

HOSPITAL_FORWARD_LABELS = f"""
WITH judged AS ({CREATININE_AKI_EVENTS})
SELECT a.labevent_id, a.hadm_id, a.charttime, count(b.labevent_id) AS n_ahead, max(b.aki_event) AS forward_label,
       min(b.charttime) FILTER (b.aki_event = 1) AS next_event_time
FROM judged a LEFT JOIN judged b
  ON a.hadm_id = b.hadm_id AND b.charttime > a.charttime AND b.charttime <= a.charttime + INTERVAL 24 HOUR
GROUP BY ALL
"""


def _build_lab_features_sql(condition: str) -> str:
    return f"""
WITH labs AS (SELECT * FROM ({CLEAN_LAB_EVENTS}) WHERE {condition})
SELECT a.labevent_id, a.hadm_id, a.charttime, avg(b.valuenum) AS feat_mean, max(b.valuenum) AS feat_max,
       stddev_samp(b.valuenum) AS feat_std, last(b.valuenum ORDER BY b.charttime, b.labevent_id) AS curr_scr
FROM labs a JOIN labs b
  ON a.hadm_id = b.hadm_id AND b.charttime > a.charttime - INTERVAL 24 HOUR AND b.charttime <= a.charttime
GROUP BY ALL
"""


def _build_hospital_samples_sql(lab_features_sql: str) -> str:
    return f"""
WITH first_labels AS (
    SELECT * FROM ({HOSPITAL_AKI_LABELS})
    QUALIFY row_number() OVER (PARTITION BY hadm_id, charttime ORDER BY labevent_id) = 1),
aligned AS MATERIALIZED (
    SELECT f.*, l.future_aki_label
    FROM ({lab_features_sql}) f ASOF LEFT JOIN first_labels l ON f.hadm_id = l.hadm_id AND f.charttime <= l.charttime)
SELECT aligned.*, subject_id, age, CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS gender, baseline_scr,
       curr_scr / baseline_scr AS scr_ratio, curr_scr - baseline_scr AS scr_delta
FROM aligned JOIN ({HOSPITAL_COHORT}) USING (hadm_id)
WHERE future_aki_label IS NOT NULL
"""


ROLLING_LAB_FEATURES = _build_lab_features_sql("true")

HOSPITAL_SAMPLES = _build_hospital_samples_sql(ROLLING_LAB_FEATURES)

HOSPITAL_CREATININE_SAMPLES = _build_hospital_samples_sql(
    _build_lab_features_sql("itemid = 50912")
)

NEXT_CREATININE_ASOF = """
SELECT a.labevent_id, a.hadm_id, a.charttime, b.labevent_id AS next_labevent_id, b.charttime AS next_charttime,
       b.valuenum AS next_valuenum, (epoch_us(b.charttime) - epoch_us(a.charttime)) / 3600e6 AS wait_hours
FROM labevents a LEFT JOIN labevents b ON a.hadm_id = b.hadm_id AND b.itemid = 50912 AND b.charttime >= a.charttime
WHERE a.hadm_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.labevent_id ORDER BY b.charttime, b.labevent_id) = 1
"""

ICU_COHORT = """
SELECT stay_id, subject_id, hadm_id, los, count(patientweight) AS n_weights, avg(patientweight) AS weight
FROM icustays LEFT JOIN inputevents USING (stay_id)
WHERE los >= 2
GROUP BY ALL
"""

CLEAN_CHART_EVENTS = """
SELECT stay_id, charttime, itemid,
       CASE itemid WHEN 220045 THEN 'hr' WHEN 220210 THEN 'rr' WHEN 220179 THEN 'sbp' WHEN 220181 THEN 'dbp'
            ELSE itemid::VARCHAR END AS item_name,
       CASE WHEN NOT was_masked THEN valuenum END AS valuenum, valueuom, was_masked
FROM (SELECT *, coalesce(itemid = 220045 AND valuenum NOT BETWEEN 20 AND 300
                      OR itemid = 220210 AND valuenum NOT BETWEEN 4 AND 60, false) AS was_masked
      FROM chartevents)
"""

VITAL_READINGS = f"SELECT * FROM ({CLEAN_CHART_EVENTS}) WHERE item_name IN ('hr', 'rr', 'sbp', 'dbp')"

TYPED_OUTPUT_EVENTS = f"""
SELECT stay_id, charttime, itemid, value,
       CASE WHEN regexp_full_match(value, '{NUMBER_PATTERN}') AND isfinite(try_cast(value AS DOUBLE))
            THEN try_cast(value AS DOUBLE) END AS volume
FROM outputevents
"""

HOURLY_OUTPUT = f"""
SELECT stay_id, date_trunc('hour', charttime) AS charttime, sum(volume) AS hourly_uo
FROM ({TYPED_OUTPUT_EVENTS}) WHERE volume IS NOT NULL GROUP BY ALL
"""

STAY_WEIGHTS = """
SELECT stay_id, count(*) AS n_weights, avg(patientweight) AS weight
FROM inputevents WHERE patientweight IS NOT NULL GROUP BY ALL
"""

HOURLY_URINE_RATE = f"""
SELECT stay_id, charttime, hourly_uo, weight, hourly_uo / nullif(weight, 0) AS uo_rate
FROM ({HOURLY_OUTPUT}) JOIN ({STAY_WEIGHTS}) USING (stay_id)
"""


def build_oliguria_events_sql(rates_sql: str) -> str:
    """Build a query for trailing six-hour means, observed hour counts and AKI flags from an hourly rates query."""
    return f"""
WITH rates AS ({rates_sql})
SELECT a.stay_id, a.charttime, a.uo_rate, avg(b.uo_rate) AS uo_avg_6h, count(*) AS n_hours,
       CASE WHEN avg(b.uo_rate) < 0.5 - 1e-9 THEN 1 ELSE 0 END AS aki_event
FROM rates a JOIN rates b
  ON a.stay_id = b.stay_id AND b.charttime > a.charttime - INTERVAL 6 HOUR AND b.charttime <= a.charttime
GROUP BY ALL
"""


OLIGURIA_AKI_EVENTS = (
    f"SELECT * EXCLUDE (n_hours) FROM ({build_oliguria_events_sql(HOURLY_URINE_RATE)})"
)

ICU_AKI_LABELS = f"""
WITH judged AS ({OLIGURIA_AKI_EVENTS}),
recent AS (
    SELECT a.stay_id, a.charttime, max(b.aki_event) AS recent_aki
    FROM judged a JOIN judged b
      ON a.stay_id = b.stay_id AND b.charttime > a.charttime - INTERVAL 24 HOUR AND b.charttime <= a.charttime
    GROUP BY ALL)
SELECT *, lead(recent_aki) OVER (PARTITION BY stay_id ORDER BY charttime) AS future_aki_label FROM recent
"""

VITAL_WINDOWS = f"""
SELECT stay_id, item_name, date_trunc('hour', charttime) - to_hours(back) AS window_start,
       count(valuenum) AS n_values, avg(valuenum) AS mean_value
FROM (SELECT *, min(charttime) OVER (PARTITION BY stay_id, itemid) AS first_time FROM ({VITAL_READINGS})),
     range(24) hours(back)
WHERE date_trunc('hour', charttime) - to_hours(back) >= date_trunc('hour', first_time)
GROUP BY ALL
"""

VITALS_FEATURES = f"""
SELECT stay_id, window_start AS charttime,
       max(mean_value) FILTER (item_name = 'hr') AS hr, max(mean_value) FILTER (item_name = 'rr') AS rr,
       max(mean_value) FILTER (item_name = 'sbp') AS sbp, max(mean_value) FILTER (item_name = 'dbp') AS dbp
FROM ({VITAL_WINDOWS}) GROUP BY ALL
"""

URINE_FEATURES = f"""
SELECT stay_id, hour_start - to_hours(back) AS charttime,
       avg(uo_rate) AS feat_uo_mean, stddev_samp(uo_rate) AS feat_uo_std
FROM (SELECT stay_id, charttime AS hour_start, uo_rate, min(charttime) OVER (PARTITION BY stay_id) AS first_hour
      FROM ({HOURLY_URINE_RATE})),
     range(24) hours(back)
WHERE hour_start - to_hours(back) >= first_hour
GROUP BY ALL
"""

ICU_FEATURES = f"SELECT * FROM ({VITALS_FEATURES}) JOIN ({URINE_FEATURES}) USING (stay_id, charttime)"

ICU_SAMPLES = f"""
WITH aligned AS MATERIALIZED (
    SELECT f.*, l.future_aki_label
    FROM ({ICU_FEATURES}) f ASOF LEFT JOIN ({ICU_AKI_LABELS}) l ON f.stay_id = l.stay_id AND f.charttime <= l.charttime)
SELECT aligned.*, subject_id FROM aligned JOIN icustays USING (stay_id)
WHERE los >= 2 AND future_aki_label IS NOT NULL
"""

ICU_FORECAST_SAMPLES = f"""
SELECT f.stay_id, f.charttime + INTERVAL 24 HOUR AS charttime, hr, rr, sbp, dbp, feat_uo_mean, feat_uo_std,
       max(aki_event) AS forward_label, subject_id
FROM ({ICU_FEATURES}) f
JOIN ({OLIGURIA_AKI_EVENTS}) e ON e.stay_id = f.stay_id
 AND e.charttime > f.charttime + INTERVAL 24 HOUR AND e.charttime <= f.charttime + INTERVAL 48 HOUR
JOIN icustays s ON s.stay_id = f.stay_id AND los >= 2
GROUP BY ALL
"""

PREADMISSION_LAB_SUMMARY = """
SELECT a.hadm_id, itemid, count(*) AS n_results, min(valuenum) AS min_value, max(valuenum) AS max_value,
       max(charttime) AS latest_time, last(valuenum ORDER BY charttime, labevent_id) AS latest_value
FROM admissions a JOIN labevents l
  ON l.subject_id = a.subject_id AND charttime BETWEEN admittime - INTERVAL 7 DAY AND admittime
WHERE valuenum IS NOT NULL
GROUP BY ALL
"""

_ITEM_COLUMNS = ", ".join(
    f"""avg(valuenum) FILTER (itemid = {code}) AS {name}_mean,
        last(valuenum ORDER BY b.charttime, labevent_id) FILTER (itemid = {code} AND valuenum IS NOT NULL)
            AS {name}_last"""
    for code, name in ((50912, "creatinine"), (50971, "potassium"), (59040, "urea"))
)

LAB_ITEM_FEATURES_WIDE = f"""
WITH labs AS (SELECT * FROM ({CLEAN_LAB_EVENTS}) WHERE itemid IN (50912, 50971, 59040))
SELECT a.hadm_id, a.charttime, {_ITEM_COLUMNS}
FROM (SELECT DISTINCT hadm_id, charttime FROM labs) a JOIN labs b
  ON a.hadm_id = b.hadm_id AND b.charttime > a.charttime - INTERVAL 24 HOUR AND b.charttime <= a.charttime
GROUP BY ALL
"""

ROLLING_VITAL_FEATURES = f"""
SELECT stay_id, item_name, charttime, count(valuenum) OVER past AS n_values, avg(valuenum) OVER past AS mean_value,
       min(valuenum) OVER past AS min_value, max(valuenum) OVER past AS max_value,
       stddev_samp(valuenum) OVER past AS std_value
FROM ({VITAL_READINGS})
WINDOW past AS (PARTITION BY stay_id, item_name ORDER BY epoch_us(charttime)
                RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY stay_id, item_name, charttime) = 1
"""

ICU_SAMPLES_WITH_CREATININE = f"""
WITH latest AS (
    SELECT s.stay_id, s.charttime, future_aki_label,
           last(valuenum ORDER BY l.charttime, labevent_id) AS latest_scr, max(l.charttime) AS latest_scr_time
    FROM ({ICU_SAMPLES}) s LEFT JOIN labevents l
      ON l.subject_id = s.subject_id AND itemid = 50912 AND valuenum > 0 AND valuenum <= 30
     AND l.charttime > s.charttime - INTERVAL 48 HOUR AND l.charttime <= s.charttime
    GROUP BY ALL)
SELECT latest.*, baseline_scr, latest_scr / baseline_scr AS scr_ratio
FROM latest JOIN icustays USING (stay_id) LEFT JOIN ({BASELINE_CREATININE}) USING (hadm_id)
"""

HOURLY_FLUID_BALANCE = f"""
WITH infusion_hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', starttime), greatest(starttime, endtime), INTERVAL 1 HOUR)) AS h
    FROM inputevents WHERE amount IS NOT NULL AND lower(amountuom) = 'ml'),
flows AS (
    SELECT stay_id, h AS charttime,
           CASE WHEN endtime <= starttime THEN amount
                ELSE amount * (epoch_us(least(endtime, h + INTERVAL 1 HOUR)) - epoch_us(greatest(starttime, h)))
                            / (epoch_us(endtime) - epoch_us(starttime)) END AS intake, 0::DOUBLE AS output
    FROM infusion_hours WHERE endtime <= starttime OR h < endtime
    UNION ALL SELECT stay_id, charttime, 0, hourly_uo FROM ({HOURLY_OUTPUT}))
SELECT stay_id, charttime, sum(intake) AS intake_ml, sum(output) AS output_ml,
       sum(sum(intake)) OVER so_far AS total_intake_ml, sum(sum(output)) OVER so_far AS total_output_ml
FROM flows GROUP BY stay_id, charttime
WINDOW so_far AS (PARTITION BY stay_id ORDER BY charttime)
"""

AS_KNOWN_LAB_FEATURES = f"""
WITH labs AS (SELECT c.*, storetime FROM ({CLEAN_LAB_EVENTS}) c JOIN labevents USING (labevent_id)),
pairs AS (
    SELECT t.hadm_id, t.charttime AS t, f.* EXCLUDE (hadm_id), coalesce(f.storetime <= t.charttime, false) AS known
    FROM (SELECT DISTINCT hadm_id, charttime FROM labs) t JOIN labs f
      ON f.hadm_id = t.hadm_id AND f.charttime > t.charttime - INTERVAL 24 HOUR AND f.charttime <= t.charttime)
SELECT labevent_id, features.* FROM labs JOIN (
    SELECT hadm_id, t AS charttime, count(*) FILTER (known) AS n_known, count(*) FILTER (NOT known) AS n_pending,
           avg(valuenum) FILTER (known) AS feat_mean, max(valuenum) FILTER (known) AS feat_max,
           stddev_samp(valuenum) FILTER (known) AS feat_std,
           last(valuenum ORDER BY pairs.charttime, labevent_id) FILTER (known) AS curr_scr
    FROM pairs GROUP BY hadm_id, t) features USING (hadm_id, charttime)
"""

MIDNIGHT_FEATURES = f"""
SELECT date_trunc('day', c.charttime - INTERVAL 1 MICROSECOND)::TIMESTAMP + INTERVAL 1 DAY AS list_time, c.hadm_id,
       last(labevent_id ORDER BY c.charttime, labevent_id) AS last_labevent_id, count(*) AS n_known,
       avg(c.valuenum) AS feat_mean, max(c.valuenum) AS feat_max, stddev_samp(c.valuenum) AS feat_std,
       last(c.valuenum ORDER BY c.charttime, labevent_id) AS curr_scr
FROM ({CLEAN_LAB_EVENTS}) c JOIN labevents USING (labevent_id)
WHERE storetime <= list_time AND c.hadm_id IN (SELECT hadm_id FROM ({HOSPITAL_COHORT})) GROUP BY ALL
"""
