-- Retraining action and escalation level per model-week, seasons considered.
WITH cur AS (
    SELECT model_name, week, f1, pr_auc, max_psi, n_drifted, upper(trim(alert_status)) AS alert_status, run_at
    FROM monitor_history
    QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
), s AS (
    SELECT c.*,
           EXISTS (SELECT 1 FROM season_calendar sc
                   WHERE sc.start_date <= DATE '2024-01-01' + INTERVAL (7 * c.week - 1) DAY
                     AND sc.end_date >= DATE '2024-01-01' + INTERVAL (7 * (c.week - 1)) DAY) AS seasonal,
           lag(max_psi) OVER (PARTITION BY model_name ORDER BY week) AS prev_psi,
           lead(max_psi) OVER (PARTITION BY model_name ORDER BY week) AS next_psi,
           coalesce(f1 < 0.80, false) AS low
    FROM cur c
), t AS (
    SELECT *, max_psi >= 0.10 AND coalesce(prev_psi < 0.10 AND next_psi < 0.10, false) AS spike FROM s
)
SELECT model_name, week, seasonal, spike,
       CASE WHEN seasonal AND (max_psi >= 0.10 OR low) THEN 'watch'
            WHEN seasonal THEN 'none'
            WHEN max_psi >= 0.20 AND low THEN 'retrain_now'
            WHEN spike THEN 'watch'
            WHEN max_psi >= 0.20 THEN 'schedule_retrain'
            WHEN max_psi >= 0.10 OR low THEN 'watch'
            ELSE 'none' END AS action,
       CASE WHEN max_psi < 0.10 THEN 'stable' WHEN max_psi < 0.20 THEN 'warning'
            WHEN max_psi < 0.25 THEN 'significant' ELSE 'critical' END AS level
FROM t
