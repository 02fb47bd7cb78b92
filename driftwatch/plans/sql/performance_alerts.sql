-- One critical performance alert per model-week with macro F1 below 0.80.
WITH cur AS (
    SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, upper(trim(alert_status)) AS alert_status, run_at
    FROM monitor_history
    QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
)
SELECT model_name, week, 'CRITICAL' AS severity, 'performance_degradation' AS type, f1,
       'Week ' || week || ': F1 ' || printf('%.4f', round(f1, 4)) || ' below 0.80' AS message,
       'Retrain and check whether drift caused it' AS action
FROM cur WHERE f1 < 0.80
