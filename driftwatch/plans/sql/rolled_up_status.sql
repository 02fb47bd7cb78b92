-- Worst alert severity per model-week beside the stored status.
WITH cur AS (
    SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, upper(trim(alert_status)) AS alert_status, run_at
    FROM monitor_history
    QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
)
SELECT model_name, week, s AS alert_status, alert_status AS stored_status, s = alert_status AS matches
FROM (SELECT *, CASE WHEN max_psi >= 0.20 OR coalesce(f1 < 0.80, false) THEN 'CRITICAL'
                     WHEN max_psi >= 0.10 THEN 'WARNING' ELSE 'OK' END AS s FROM cur)
