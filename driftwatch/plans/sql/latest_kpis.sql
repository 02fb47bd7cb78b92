-- Headline figures of each model's highest week.
WITH cur AS (
    SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, upper(trim(alert_status)) AS alert_status, run_at
    FROM monitor_history
    QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
), d AS (
    SELECT *, f1 - lag(f1) OVER (PARTITION BY model_name ORDER BY week) AS f1_delta FROM cur
)
SELECT model_name, week, f1, max_psi, n_drifted, alert_status,
       CASE WHEN max_psi >= 0.20 THEN 'CRITICAL' WHEN max_psi >= 0.10 THEN 'WARNING' ELSE 'OK' END AS psi_status,
       f1_delta
FROM d QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY week DESC) = 1
