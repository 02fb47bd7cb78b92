-- F1 change from each model's previous present week.
WITH cur AS (
    SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, upper(trim(alert_status)) AS alert_status, run_at
    FROM monitor_history
    QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
)
SELECT model_name, week, f1,
       lag(week) OVER (PARTITION BY model_name ORDER BY week) AS prev_week,
       f1 - lag(f1) OVER (PARTITION BY model_name ORDER BY week) AS f1_delta
FROM cur
