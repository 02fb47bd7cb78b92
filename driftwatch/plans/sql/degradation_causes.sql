-- For each F1 breach, the first drifted week up to it and the likely cause.
WITH cur AS (
    SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, upper(trim(alert_status)) AS alert_status, run_at
    FROM monitor_history
    QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
), f AS (
    SELECT *, min(CASE WHEN max_psi >= 0.10 THEN week END)
                  OVER (PARTITION BY model_name ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_drift_week
    FROM cur
)
SELECT model_name, week, f1, first_drift_week,
       CASE WHEN first_drift_week IS NOT NULL THEN 'drift' ELSE 'labels_or_feed' END AS cause
FROM f WHERE f1 < 0.80
