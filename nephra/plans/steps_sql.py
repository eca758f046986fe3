"""Reference DuckDB SQL for the intermediate tables, used to compute expected results in tests."""

from nephra.plans import sql as plans

_RESULT_COLUMNS = "labevent_id, subject_id, hadm_id, itemid, charttime, valuenum"

LAB_RESULTS = (
    f"SELECT {_RESULT_COLUMNS}, hadm_id IS NOT NULL AS is_inpatient FROM labevents"
)

CREATININE_RESULTS = f"SELECT {_RESULT_COLUMNS} FROM labevents WHERE itemid = 50912"

INPATIENT_RESULTS = f"SELECT {_RESULT_COLUMNS} FROM labevents WHERE hadm_id IS NOT NULL"

END_STAGE_DIAGNOSES = (
    "SELECT * FROM diagnoses_icd WHERE icd_code IN ('5855', '5856', 'N185', 'N186')"
)

END_STAGE_PATIENTS = plans.END_STAGE_PATIENTS

END_STAGE_RESULTS = f"SELECT {_RESULT_COLUMNS} FROM labevents WHERE subject_id IN ({END_STAGE_PATIENTS})"

ADMISSIONS_WITHOUT_END_STAGE = f"""
SELECT hadm_id, subject_id, admittime FROM admissions WHERE subject_id NOT IN ({END_STAGE_PATIENTS})
"""

ADMISSION_DEMOGRAPHICS = plans.ADMISSION_DEMOGRAPHICS

ADULT_ADMISSIONS = f"SELECT * FROM ({ADMISSION_DEMOGRAPHICS}) WHERE age >= 18"

ENCODED_GENDERS = "SELECT subject_id, gender, (gender IS NOT DISTINCT FROM 'M')::INT AS is_male FROM patients"

BASELINE_LOOKBACKS = "SELECT hadm_id, admittime - INTERVAL 7 DAY AS lookback_start, admittime FROM admissions"

BASELINE_CANDIDATES = f"SELECT *, coalesce(prior_scr, first_scr) AS baseline_scr FROM ({plans.BASELINE_CANDIDATES})"

PRIOR_CREATININE = f"SELECT hadm_id, prior_scr FROM ({BASELINE_CANDIDATES}) WHERE prior_scr IS NOT NULL"

FIRST_CREATININE = f"SELECT hadm_id, first_time, first_scr FROM ({BASELINE_CANDIDATES}) WHERE first_time IS NOT NULL"

CREATININE_LOWS = f"""
WITH scr AS (SELECT * FROM ({plans.CLEAN_LAB_EVENTS}) WHERE itemid = 50912)
SELECT a.hadm_id, a.charttime, min(b.valuenum) AS min_scr_48h,
       last(b.valuenum ORDER BY b.charttime, b.labevent_id) AS curr_scr
FROM scr a JOIN scr b
  ON a.hadm_id = b.hadm_id AND b.charttime > a.charttime - INTERVAL 48 HOUR AND b.charttime <= a.charttime
GROUP BY ALL
"""

CREATININE_SUCCESSORS = f"""
SELECT hadm_id, charttime, curr_scr,
       lead(charttime) OVER in_order AS next_charttime, lead(curr_scr) OVER in_order AS next_scr
FROM ({CREATININE_LOWS}) WINDOW in_order AS (PARTITION BY hadm_id ORDER BY charttime)
"""

CREATININE_CHANGES = f"""
SELECT DISTINCT hadm_id, charttime, curr_scr, baseline_scr,
       curr_scr / baseline_scr AS scr_ratio, curr_scr - baseline_scr AS scr_delta
FROM ({plans.CREATININE_AKI_EVENTS})
"""

LONG_STAYS = "SELECT * FROM icustays WHERE los >= 2"

STAY_WEIGHTS = plans.STAY_WEIGHTS

HOURLY_OUTPUT = plans.HOURLY_OUTPUT

MEAN_URINE_RATES = f"""
SELECT stay_id, charttime, uo_avg_6h, n_hours FROM ({plans.build_oliguria_events_sql(plans.HOURLY_URINE_RATE)})
"""

VITAL_READINGS = (
    f"SELECT stay_id, charttime, item_name, valuenum FROM ({plans.VITAL_READINGS})"
)

VITAL_WINDOWS = plans.VITAL_WINDOWS

ICU_FEATURES = plans.ICU_FEATURES

ICU_MODEL_INPUTS = (
    f"SELECT * EXCLUDE (stay_id, charttime, subject_id) FROM ({plans.ICU_SAMPLES})"
)
