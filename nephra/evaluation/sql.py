"""Reference implementations of the evaluation metrics in DuckDB SQL, used by tests to verify results."""

from nephra.reports.sql import CREATININE_ONSETS

SCORE_DECISIONS = (
    "SELECT *, (probability >= 0.54::DOUBLE)::INT AS predicted FROM risk_scores"
)

EVALUABLE_SCORES = f"SELECT * FROM ({SCORE_DECISIONS}) WHERE probability BETWEEN 0 AND 1 AND outcome IN (0, 1)"

# Mann-Whitney formulation of the AUROC. Requires a mid_rank column.
_AUROC = """(sum(mid_rank * outcome) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)"""
_CLASS_SIZES = "count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative"


def _mid_rank(keys: str) -> str:
    return f"""rank() OVER (PARTITION BY {keys} ORDER BY probability)
               + (count(*) OVER (PARTITION BY {keys}, probability) - 1) / 2 AS mid_rank"""


RANKING_METRICS = f"""
SELECT model_name, {_CLASS_SIZES}, {_AUROC} AS auroc, avg(precision_here) FILTER (outcome = 1) AS average_precision
FROM (SELECT *, {_mid_rank("model_name")},
             avg(outcome) OVER (PARTITION BY model_name ORDER BY probability DESC) AS precision_here
      FROM ({EVALUABLE_SCORES}))
GROUP BY model_name
"""

ROC_PR_CURVE = f"""
SELECT DISTINCT model_name, probability AS threshold,
       (sum(outcome) OVER above)::BIGINT AS tp, (sum(1 - outcome) OVER above)::BIGINT AS fp,
       sum(outcome) OVER above / nullif(sum(outcome) OVER whole, 0) AS recall_score,
       sum(1 - outcome) OVER above / nullif(sum(1 - outcome) OVER whole, 0) AS false_positive_rate,
       avg(outcome) OVER above AS precision_score
FROM ({EVALUABLE_SCORES})
WINDOW whole AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY probability DESC)
"""

CONFUSION_MATRIX = f"""
SELECT model_name,
       count(*) FILTER (outcome = 0 AND predicted = 0) AS tn, count(*) FILTER (outcome = 0 AND predicted = 1) AS fp,
       count(*) FILTER (outcome = 1 AND predicted = 0) AS fn, count(*) FILTER (outcome = 1 AND predicted = 1) AS tp,
       (SELECT count(*) FROM risk_scores r WHERE r.model_name = j.model_name) - count(*) AS n_skipped
FROM ({EVALUABLE_SCORES}) j GROUP BY model_name
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, report_line,
           coalesce(avg((outcome = class)::INT) FILTER (predicted = class), 0) AS precision_score,
           coalesce(avg((predicted = class)::INT) FILTER (outcome = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (outcome = class) AS support, avg((outcome = predicted)::INT) AS accuracy
    FROM ({EVALUABLE_SCORES}), (VALUES (0, 'no_aki'), (1, 'aki')) lines(class, report_line)
    GROUP BY model_name, report_line)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
"""

THRESHOLD_SWEEP = f"""
WITH cells AS (
    SELECT model_name, pct::INT AS threshold_pct,
           count(*) FILTER (alert AND outcome = 1) AS tp, count(*) FILTER (alert AND outcome = 0) AS fp,
           count(*) FILTER (NOT alert AND outcome = 1) AS fn, count(*) FILTER (NOT alert AND outcome = 0) AS tn,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
           count(DISTINCT subject_id) FILTER (alert) AS n_patients_alerted
    FROM (SELECT *, probability >= pct / 100 AS alert FROM ({EVALUABLE_SCORES}), range(101) steps(pct))
    GROUP BY model_name, pct)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold_pct) = 1 AS is_best FROM cells
"""

DECISION_CURVE = f"""
SELECT model_name, threshold_pct, (tp - fp * odds) / n AS net_benefit,
       (tp + fn - (fp + tn) * odds) / n AS alert_all_benefit,
       net_benefit > greatest(alert_all_benefit, 0) + 1e-12 AS is_useful
FROM (SELECT *, tp + fp + fn + tn AS n, threshold_pct / (100 - threshold_pct) AS odds FROM ({THRESHOLD_SWEEP}))
WHERE threshold_pct < 100
"""

SUBGROUP_EVALUATION = f"""
WITH known AS (
    SELECT *, anchor_age + year(scored_at) - anchor_year AS age
    FROM ({EVALUABLE_SCORES}) JOIN patients USING (subject_id)),
members AS (
    SELECT *, 'gender' AS group_kind, CASE WHEN gender = 'M' THEN 'M' ELSE 'other' END AS subgroup FROM known
    UNION ALL SELECT *, 'year', year(scored_at)::VARCHAR FROM known
    UNION ALL SELECT *, 'age', CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 65 THEN '65+'
                                    WHEN age >= 45 THEN '45-64' ELSE 'under 45' END FROM known)
SELECT model_name, group_kind, subgroup, {_CLASS_SIZES}, {_AUROC} AS auroc,
       avg(predicted) FILTER (outcome = 1) AS recall_score, avg(predicted) FILTER (outcome = 0) AS false_positive_rate
FROM (SELECT *, {_mid_rank("model_name, group_kind, subgroup")} FROM members)
GROUP BY model_name, group_kind, subgroup
"""

ALERT_LEAD_TIME = f"""
SELECT model_name, hadm_id, onset_time, count(DISTINCT scored_at) FILTER (counts) AS n_alerts,
       min(scored_at) FILTER (counts) AS first_alert_time,
       (epoch_us(onset_time) - epoch_us(first_alert_time)) / 3600e6 AS lead_hours
FROM (SELECT *, predicted = 1 AND scored_at >= onset_time - INTERVAL 24 HOUR AND scored_at < onset_time AS counts
      FROM ({SCORE_DECISIONS}) JOIN ({CREATININE_ONSETS}) USING (hadm_id))
GROUP BY model_name, hadm_id, onset_time
"""

ALERT_SUPPRESSION_REPLAY = """
WITH RECURSIVE triggers AS (SELECT * FROM risk_scores WHERE probability BETWEEN 0.54 AND 1),
sent AS (
    SELECT model_name, hadm_id, 1 AS alert_no, min(scored_at) AS alert_time FROM triggers GROUP BY ALL
    UNION ALL
    SELECT model_name, hadm_id, alert_no + 1, min(scored_at) FROM sent JOIN triggers USING (model_name, hadm_id)
    WHERE scored_at >= alert_time + INTERVAL 24 HOUR GROUP BY ALL)
SELECT model_name, hadm_id, alert_no, alert_time, count(DISTINCT scored_at) - 1 AS n_silenced,
       max(probability) AS peak_probability, bool_or(outcome = 1) FILTER (outcome IN (0, 1)) AS confirmed
FROM sent JOIN triggers USING (model_name, hadm_id)
WHERE scored_at >= alert_time AND scored_at < alert_time + INTERVAL 24 HOUR GROUP BY ALL
"""
