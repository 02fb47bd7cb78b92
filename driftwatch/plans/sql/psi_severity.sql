-- Each model-week's largest PSI banded by the alert thresholds.
WITH cur AS (
    SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, upper(trim(alert_status)) AS alert_status, run_at
    FROM monitor_history
    QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
)
SELECT model_name, week, max_psi,
       CASE WHEN max_psi >= 0.20 THEN 'CRITICAL' WHEN max_psi >= 0.10 THEN 'WARNING' ELSE 'OK' END AS psi_status
FROM cur
