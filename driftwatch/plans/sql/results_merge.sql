-- One current row per model and week: the latest run wins.
WITH cur AS (
    SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, upper(trim(alert_status)) AS alert_status, run_at
    FROM monitor_history
    QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
)
SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, alert_status, run_at FROM cur
