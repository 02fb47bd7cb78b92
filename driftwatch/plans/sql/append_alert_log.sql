-- The stored log after appending the alerts raised from the current results, once per identity.
WITH present AS (
    SELECT line_id, raw FROM alert_log_lines WHERE NOT regexp_matches(raw, '^[\s]*$')
), ok AS (
    SELECT line_id, raw FROM present
    WHERE json_valid(raw) AND json_type(raw::JSON) = 'OBJECT'
      AND json_extract_string(raw, '$.severity') IS NOT NULL AND json_extract_string(raw, '$.type') IS NOT NULL
), parsed AS (
    SELECT line_id,
           upper(trim(json_extract_string(raw, '$.severity'))) AS severity,
           json_extract_string(raw, '$.type') AS type,
           json_extract_string(raw, '$.message') AS message,
           json_extract_string(raw, '$.action') AS action,
           try_cast(json_extract_string(raw, '$.timestamp') || '+00:00' AS TIMESTAMPTZ) AS logged_at,
           coalesce(try_cast(trim(json_extract_string(raw, '$.batch')) AS INTEGER),
                    try_cast(nullif(regexp_extract(json_extract_string(raw, '$.message'), '^(?:Batch|Week) (\d+)', 1), '') AS INTEGER)) AS batch,
           json_extract_string(raw, '$.model') AS model
    FROM ok
),
cur AS (
    SELECT model_name, week, f1, max_psi, n_drifted
    FROM monitor_history QUALIFY row_number() OVER (PARTITION BY model_name, week ORDER BY run_at DESC) = 1
),
raised AS (
    SELECT model_name, week, CASE WHEN max_psi >= 0.20 THEN 'CRITICAL' ELSE 'WARNING' END AS severity, 'data_drift' AS type,
           'Week ' || week || ': max PSI ' || printf('%.3f', round(max_psi, 3)) || ', ' || n_drifted || ' drifted features' AS message,
           CASE WHEN max_psi >= 0.20 THEN 'Retrain and check upstream data' ELSE 'Watch closely; do not retrain yet' END AS action
    FROM cur WHERE max_psi >= 0.10
    UNION ALL
    SELECT model_name, week, 'CRITICAL', 'performance_degradation',
           'Week ' || week || ': F1 ' || printf('%.4f', round(f1, 4)) || ' below 0.80', 'Retrain and check whether drift caused it'
    FROM cur WHERE f1 < 0.80
)
SELECT 'log' AS source, line_id, model, batch, severity, type, message, action, logged_at FROM parsed
UNION ALL
SELECT 'new', NULL, r.model_name, r.week::INTEGER, r.severity, r.type, r.message, r.action, TIMESTAMPTZ '2025-01-06 09:00:00+00'
FROM raised r
WHERE NOT EXISTS (
    SELECT 1 FROM parsed p WHERE p.model = r.model_name AND p.batch = r.week AND p.type = r.type
)
