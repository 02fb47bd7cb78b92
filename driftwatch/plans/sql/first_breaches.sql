-- First week each model's stored status was exactly WARNING or exactly CRITICAL.
WITH cur AS (
    SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, upper(trim(alert_status)) AS alert_status, run_at
    FROM monitor_history
    QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
)
SELECT model_name, alert_status AS status, week, max_psi
FROM cur WHERE alert_status IN ('WARNING', 'CRITICAL')
QUALIFY row_number() OVER (PARTITION BY model_name, alert_status ORDER BY week) = 1
