-- Per week, every feature with a PSI ranked by descending PSI (compared at 12 decimals, ties in
-- feature order), its status band, and the week's largest PSI and drifted count.
WITH psi AS (
    SELECT * FROM ({psi_by_week})
),
summary AS (
    SELECT week, coalesce(max(psi), 0.0)::DOUBLE AS max_psi, count(*) FILTER (WHERE psi > 0.10)::INTEGER AS n_drifted
    FROM psi GROUP BY week
)
SELECT p.week,
       row_number() OVER (PARTITION BY p.week ORDER BY round(p.psi, 12) DESC, list_position(
           ['v1', 'v2', 'v3', 'v4', 'v5', 'v6', 'v7', 'v8', 'v9', 'v10', 'v11', 'v12', 'v13', 'v14', 'v15', 'v16', 'v17', 'v18', 'v19', 'v20', 'v21', 'v22', 'v23', 'v24', 'v25', 'v26', 'v27', 'v28', 'amount_log', 'hour'],
           p.feature))::INTEGER AS rank,
       p.feature, p.psi,
       CASE WHEN p.psi >= 0.20 THEN 'CRITICAL' WHEN p.psi >= 0.10 THEN 'WARNING' ELSE 'OK' END AS status,
       s.max_psi, s.n_drifted
FROM psi p JOIN summary s USING (week)
WHERE p.psi IS NOT NULL
