-- One data-drift alert per model-week whose largest PSI reaches 0.10.
WITH cur AS (
    SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, upper(trim(alert_status)) AS alert_status, run_at
    FROM monitor_history
    QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
)
SELECT model_name, week,
       CASE WHEN max_psi >= 0.20 THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
       'data_drift' AS type, max_psi, n_drifted,
       'Week ' || week || ': max PSI ' || printf('%.3f', round(max_psi, 3)) || ', ' || n_drifted || ' drifted features' AS message,
       CASE WHEN max_psi >= 0.20 THEN 'Retrain and check upstream data' ELSE 'Watch closely; do not retrain yet' END AS action
FROM cur WHERE max_psi >= 0.10
