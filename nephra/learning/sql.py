"""Reference implementation of early stopping in DuckDB SQL, used by tests to verify results."""

EARLY_STOPPING_ROUND = """
WITH entries AS (
    SELECT trial_id, unnest(tune_aucpr) AS score, generate_subscripts(tune_aucpr, 1)::INT - 1 AS round_no
    FROM tuning_trials),
curves AS (
    SELECT trial_id, round_no, max(score) OVER so_far AS best_score
    FROM entries WINDOW so_far AS (PARTITION BY trial_id ORDER BY round_no)
    QUALIFY count(score) OVER so_far = round_no + 1),
leaders AS (SELECT *, min(round_no) OVER (PARTITION BY trial_id, best_score) AS best_round FROM curves)
SELECT trial_id, patience, best_round, best_score, round_no AS last_round,
       coalesce(round_no - best_round >= patience, false) AS stopped_early
FROM (SELECT trial_id, unnest([30, 50]) AS patience FROM tuning_trials) LEFT JOIN leaders USING (trial_id)
QUALIFY row_number() OVER (
    PARTITION BY trial_id, patience ORDER BY CASE WHEN stopped_early THEN round_no END NULLS LAST, round_no DESC) = 1
"""
