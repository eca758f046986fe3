"""Reference DuckDB SQL for the reports, used to compute expected results in tests."""

from nephra.plans import sql as plans

CREATININE_ONSETS = f"""
SELECT hadm_id, min(charttime) AS onset_time FROM ({plans.CREATININE_AKI_EVENTS}) WHERE aki_event = 1 GROUP BY ALL
"""

LABEL_DISTRIBUTION = f"""
SELECT dataset, future_aki_label, count(*) AS n_samples,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share,
       count(DISTINCT episode) AS n_episodes, count(DISTINCT subject_id) AS n_patients
FROM (SELECT 'hosp' AS dataset, hadm_id AS episode, subject_id, future_aki_label FROM ({plans.HOSPITAL_SAMPLES})
      UNION ALL SELECT 'icu', stay_id, subject_id, future_aki_label FROM ({plans.ICU_SAMPLES}))
GROUP BY dataset, future_aki_label
"""

_FEATURE_VALUES = f"""
SELECT 'hosp' AS dataset, feature, charttime, future_aki_label, x FROM ({plans.HOSPITAL_SAMPLES})
UNPIVOT INCLUDE NULLS (x FOR feature IN (
    feat_mean, feat_max, feat_std, curr_scr, age, gender, baseline_scr, scr_ratio, scr_delta))
UNION ALL
SELECT 'icu', feature, charttime, future_aki_label, x FROM ({plans.ICU_SAMPLES})
UNPIVOT INCLUDE NULLS (x FOR feature IN (hr, rr, sbp, dbp, feat_uo_mean, feat_uo_std))
"""

FEATURE_PROFILE = f"""
SELECT dataset, feature, future_aki_label, count(x) AS n_values, count(*) - count(x) AS n_null,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM ({_FEATURE_VALUES}) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH yearly AS (
    SELECT dataset, feature, year(charttime)::INT AS sample_year, count(x) AS n_values, avg(x) AS mean_value,
           avg((x IS NULL)::INT) AS missing_share, var_samp(x) AS variance
    FROM ({_FEATURE_VALUES}) GROUP BY ALL)
SELECT a.* EXCLUDE (variance),
       (a.mean_value - b.mean_value) / nullif(sqrt((a.variance + b.variance) / 2), 0) AS mean_shift,
       a.missing_share - b.missing_share AS missing_shift
FROM yearly a ASOF LEFT JOIN yearly b
  ON a.dataset = b.dataset AND a.feature = b.feature AND a.sample_year > b.sample_year
"""


def _build_attrition_sql(dataset: str, table: str, steps: dict[str, str]) -> str:
    conditions = ["true", *steps.values()]
    return " UNION ALL ".join(
        f"""SELECT '{dataset}' AS dataset, {step_no} AS step_no, '{step_name}' AS step_name, count(*) AS n_episodes,
                   count(DISTINCT subject_id) AS n_patients
            FROM {table} WHERE {" AND ".join(conditions[:step_no])}"""
        for step_no, step_name in enumerate(["all", *steps], start=1)
    )


_HOSPITAL_STEPS = {
    "known_patient": "subject_id IN (SELECT subject_id FROM patients)",
    "adult": f"hadm_id IN (SELECT hadm_id FROM ({plans.ADMISSION_DEMOGRAPHICS}) WHERE age >= 18)",
    "no_end_stage": f"subject_id NOT IN ({plans.END_STAGE_PATIENTS})",
    "valid_baseline": f"hadm_id IN (SELECT hadm_id FROM ({plans.BASELINE_CREATININE}))",
    "has_samples": f"hadm_id IN (SELECT hadm_id FROM ({plans.HOSPITAL_SAMPLES}))",
}

_ICU_STEPS = {
    "long_stay": "los >= 2",
    "has_weight": "stay_id IN (SELECT stay_id FROM inputevents WHERE patientweight IS NOT NULL)",
    "has_output": f"stay_id IN (SELECT stay_id FROM ({plans.HOURLY_URINE_RATE}))",
    "has_vitals": f"stay_id IN (SELECT stay_id FROM ({plans.VITALS_FEATURES}))",
    "has_samples": f"stay_id IN (SELECT stay_id FROM ({plans.ICU_SAMPLES}))",
}

COHORT_ATTRITION = f"""
SELECT *, coalesce(lag(n_episodes) OVER (PARTITION BY dataset ORDER BY step_no) - n_episodes, 0) AS n_dropped
FROM ({_build_attrition_sql("hosp", "admissions", _HOSPITAL_STEPS)} UNION ALL {_build_attrition_sql("icu", "icustays", _ICU_STEPS)})
"""


def _build_label_audit_sql(
    dataset: str, labels_sql: str, events_sql: str, key_col: str, order_by: str
) -> str:
    return f"""(
WITH judged AS ({events_sql}),
labelled AS (SELECT *, lead(charttime) OVER (PARTITION BY {key_col} ORDER BY {order_by}) AS next_time FROM ({labels_sql}))
SELECT '{dataset}' AS dataset, future_aki_label, coalesce(['no_event', 'event'][ahead + 1], 'unobserved') AS next_24h,
       count(*) AS n_rows, count(*) FILTER (recent_aki = 1) AS n_already_injured,
       count(*) FILTER (next_time > charttime + INTERVAL 24 HOUR) AS n_long_gap
FROM (SELECT l.*, max(e.aki_event) AS ahead
      FROM labelled l LEFT JOIN judged e
        ON e.{key_col} = l.{key_col} AND e.charttime > l.charttime AND e.charttime <= l.charttime + INTERVAL 24 HOUR
      GROUP BY ALL)
WHERE future_aki_label IS NOT NULL
GROUP BY ALL)"""


LABEL_HORIZON_AUDIT = f"""
{_build_label_audit_sql("hosp", plans.HOSPITAL_AKI_LABELS, plans.CREATININE_AKI_EVENTS, "hadm_id", "charttime, labevent_id")}
UNION ALL {_build_label_audit_sql("icu", plans.ICU_AKI_LABELS, plans.OLIGURIA_AKI_EVENTS, "stay_id", "charttime")}
"""

_NO_PATIENT = "subject_id NOT IN (SELECT subject_id FROM patients)"
_NO_STAY = "stay_id NOT IN (SELECT stay_id FROM icustays)"
_NO_ADMISSION = """t.hadm_id IS NOT NULL
    AND NOT EXISTS (FROM admissions a WHERE a.hadm_id = t.hadm_id AND a.subject_id = t.subject_id)"""
_ROW_CHECKS = (
    ("admission_patient", "admissions", _NO_PATIENT),
    ("diagnosis_patient", "diagnoses_icd", _NO_PATIENT),
    ("lab_admission", "labevents t", _NO_ADMISSION),
    ("stay_admission", "icustays t", _NO_ADMISSION),
    ("chart_stay", "chartevents", _NO_STAY),
    ("output_stay", "outputevents", _NO_STAY),
    ("input_stay", "inputevents", _NO_STAY),
    (
        "lab_time",
        "labevents LEFT JOIN admissions USING (hadm_id)",
        "charttime < admittime OR charttime > dischtime",
    ),
    (
        "chart_time",
        "chartevents LEFT JOIN icustays USING (stay_id)",
        "charttime < intime OR charttime > outtime",
    ),
    ("input_time", "inputevents", "endtime < starttime"),
)

SOURCE_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        *(
            f"SELECT '{name}' AS check_name, count(*) AS n_rows, count(*) FILTER ({predicate}) AS n_failed FROM {source}"
            for name, source, predicate in _ROW_CHECKS
        ),
        *(f"""SELECT '{event_type}_repeat', count(*),
                       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {event_type}events))
                FROM {event_type}events""" for event_type in ("chart", "output")),
    ]
)

MEASUREMENTS = """
SELECT 'labevents' AS table_name, itemid, hadm_id AS episode, charttime, storetime, valuenum, valueuom,
       itemid = 50912 AND (valuenum <= 0 OR valuenum > 30) AS masked
FROM labevents
UNION ALL
SELECT 'chartevents', itemid, stay_id, charttime, storetime, valuenum, valueuom,
       itemid = 220045 AND valuenum NOT BETWEEN 20 AND 300 OR itemid = 220210 AND valuenum NOT BETWEEN 4 AND 60
FROM chartevents
"""

MEASUREMENT_QUALITY_REPORT = f"""
SELECT table_name, itemid, count(*) AS n_rows, count(*) - count(valuenum) AS n_missing,
       count(*) FILTER (masked) AS n_masked, count(*) FILTER (storetime > charttime + INTERVAL 24 HOUR) AS n_late,
       count(DISTINCT valueuom) AS n_units, min(valuenum) FILTER (NOT masked) AS min_value,
       avg(valuenum) FILTER (NOT masked) AS mean_value, max(valuenum) FILTER (NOT masked) AS max_value
FROM ({MEASUREMENTS}) GROUP BY ALL
"""

EXACT_ITEM_COVERAGE = f"""
SELECT table_name, itemid, coalesce(year(charttime)::VARCHAR, 'all') AS chart_year, count(*) AS n_rows,
       count(DISTINCT episode) AS approx_episodes
FROM ({MEASUREMENTS}) WHERE valuenum IS NOT NULL AND episode IS NOT NULL
GROUP BY table_name, itemid, ROLLUP (year(charttime))
"""

AKI_EPISODES = f"""
WITH judged AS ({plans.CREATININE_AKI_EVENTS}),
marked AS (
    SELECT *, coalesce(charttime > lag(charttime) OVER (PARTITION BY hadm_id ORDER BY charttime) + INTERVAL 48 HOUR,
                       true)::INT AS is_new
    FROM judged WHERE aki_event = 1),
spells AS (
    SELECT hadm_id, episode_no::INT AS episode_no, min(charttime) AS onset_time, max(charttime) AS last_event_time,
           count(*) AS n_events, max(curr_scr) AS peak_scr, max(curr_scr) / max(baseline_scr) AS peak_ratio
    FROM (SELECT *, sum(is_new) OVER (PARTITION BY hadm_id ORDER BY charttime) AS episode_no FROM marked)
    GROUP BY ALL)
SELECT s.*, min(j.charttime) FILTER (n.onset_time IS NULL OR j.charttime < n.onset_time) AS recovery_time
FROM spells s
LEFT JOIN spells n ON n.hadm_id = s.hadm_id AND n.episode_no = s.episode_no + 1
LEFT JOIN judged j
  ON j.hadm_id = s.hadm_id AND j.charttime > s.last_event_time AND j.aki_event = 0 AND j.curr_scr IS NOT NULL
GROUP BY ALL
"""

AKI_STAGES = f"""
SELECT hadm_id, 1 + (second IS NOT NULL)::INT + (third IS NOT NULL)::INT AS worst_stage,
       onset AS stage_1_time, second AS stage_2_time, third AS stage_3_time
FROM (SELECT hadm_id, min(charttime) AS onset,
             min(charttime) FILTER (curr_scr >= least(2 * baseline_scr, 4)) AS second,
             min(charttime) FILTER (curr_scr >= least(3 * baseline_scr, 4)) AS third
      FROM ({plans.CREATININE_AKI_EVENTS}) WHERE aki_event = 1 GROUP BY hadm_id)
"""

OLIGURIA_STAGES = f"""
WITH hours AS (
    SELECT *, date_diff('hour', charttime, lead(charttime) OVER (PARTITION BY stay_id ORDER BY charttime)) AS step
    FROM ({plans.HOURLY_URINE_RATE})),
spans AS (
    SELECT z.stay_id, z.charttime, date_diff('hour', a.charttime, z.charttime) + 1 AS length, max(h.uo_rate) AS rate
    FROM hours z
    JOIN hours a ON a.stay_id = z.stay_id AND a.charttime BETWEEN z.charttime - INTERVAL 26 HOUR AND z.charttime
    JOIN hours h ON h.stay_id = z.stay_id AND h.charttime BETWEEN a.charttime AND z.charttime
    WHERE a.uo_rate < 0.5 AND z.uo_rate < 0.5
    GROUP BY ALL HAVING bool_and(h.step <= 3 OR h.charttime = z.charttime)),
staged AS (
    SELECT *, CASE WHEN length >= 24 AND rate < 0.3 - 1e-9 OR length >= 12 AND rate <= 1e-9 THEN 3
                   WHEN length >= 12 THEN 2 ELSE 1 END AS stage
    FROM spans WHERE length >= 6 AND rate < 0.5 - 1e-9)
SELECT stay_id, max(stage) AS worst_stage, min(charttime) AS stage_1_time,
       min(charttime) FILTER (stage > 1) AS stage_2_time, min(charttime) FILTER (stage > 2) AS stage_3_time
FROM staged GROUP BY stay_id
"""

AKI_INCIDENCE_BY_GROUP = f"""
SELECT coalesce(band, 'all') AS age_band, coalesce(sex, 'all') AS gender_group, count(*) AS n_admissions,
       count(DISTINCT subject_id) AS n_patients, count(onset_time) AS n_injured,
       count(onset_time) / count(*) AS incidence,
       median((epoch_us(onset_time) - epoch_us(admittime)) / 3600e6) AS median_onset_hours
FROM (SELECT *, CASE WHEN age >= 65 THEN '65+' WHEN age >= 45 THEN '45-64' ELSE '18-44' END AS band,
             CASE WHEN gender = 'M' THEN 'M' ELSE 'other' END AS sex
      FROM ({plans.HOSPITAL_COHORT}) LEFT JOIN ({CREATININE_ONSETS}) USING (hadm_id))
GROUP BY CUBE (band, sex) HAVING count(*) > 0
"""

AKI_DEFINITION_AGREEMENT = f"""
WITH onsets AS (
    SELECT stay_id, hadm_id,
           (SELECT min(charttime) FROM ({plans.CREATININE_AKI_EVENTS}) e
            WHERE e.hadm_id = s.hadm_id AND aki_event = 1 AND charttime >= intime
              AND (outtime IS NULL OR charttime <= outtime)) AS creatinine_onset,
           (SELECT min(charttime) FROM ({plans.OLIGURIA_AKI_EVENTS}) e
            WHERE e.stay_id = s.stay_id AND aki_event = 1) AS urine_onset
    FROM icustays s WHERE los >= 2 AND hadm_id IN (SELECT hadm_id FROM ({plans.HOSPITAL_COHORT})))
SELECT *, ['neither', 'urine_only', 'creatinine_only', 'both']
              [1 + (urine_onset IS NOT NULL)::INT + 2 * (creatinine_onset IS NOT NULL)::INT] AS agreement,
       (epoch_us(creatinine_onset) - epoch_us(urine_onset)) / 3600e6 AS urine_lead_hours
FROM onsets
"""

CREATININE_RULE_SENSITIVITY = f"""
WITH windows(window_hours) AS (VALUES (24), (48), (168)),
settings AS (
    SELECT window_hours, rise::DOUBLE AS min_rise, ratio::DOUBLE AS min_ratio
    FROM windows, (VALUES (0.2), (0.3), (0.5)) rises(rise), (VALUES (1.5), (2.0)) ratios(ratio)),
lows AS (
    SELECT window_hours, e.labevent_id, e.hadm_id, curr_scr, baseline_scr, min(l.valuenum) AS low
    FROM windows, ({plans.CREATININE_AKI_EVENTS}) e, ({plans.CLEAN_LAB_EVENTS}) l
    WHERE l.hadm_id = e.hadm_id AND l.itemid = 50912
      AND l.charttime > e.charttime - to_hours(window_hours) AND l.charttime <= e.charttime
    GROUP BY ALL)
SELECT window_hours, min_rise, min_ratio, count(labevent_id) AS n_rows, count(*) FILTER (is_event) AS n_events,
       count(DISTINCT hadm_id) FILTER (is_event) AS n_admissions
FROM (SELECT *, curr_scr >= low + min_rise OR curr_scr >= baseline_scr * min_ratio AS is_event
      FROM settings LEFT JOIN lows USING (window_hours))
GROUP BY ALL
"""

_URINE_ONLY_RATE = f"""
WITH outputevents AS (SELECT * FROM main.outputevents WHERE itemid IN (226901, 226902)) {plans.HOURLY_URINE_RATE}
"""

OLIGURIA_RULE_SENSITIVITY = f"""
WITH judged AS (
    SELECT 'all' AS item_set, * FROM ({plans.build_oliguria_events_sql(plans.HOURLY_URINE_RATE)})
    UNION ALL SELECT 'urine', * FROM ({plans.build_oliguria_events_sql(_URINE_ONLY_RATE)})),
settings AS (FROM (VALUES ('all'), ('urine')) sets(item_set), (VALUES (1), (3), (6)) needs(min_hours))
SELECT item_set, min_hours, count(stay_id) AS n_hours,
       count(*) FILTER (aki_event = 1 AND judged.n_hours >= min_hours) AS n_events,
       count(DISTINCT stay_id) FILTER (aki_event = 1 AND judged.n_hours >= min_hours) AS n_stays
FROM settings LEFT JOIN judged USING (item_set)
GROUP BY ALL
"""
