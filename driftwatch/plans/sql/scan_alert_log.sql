-- Typed alert rows from the raw log; blank and malformed lines give no row.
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
)
SELECT line_id, severity, type, message, action, logged_at, batch, model FROM parsed
