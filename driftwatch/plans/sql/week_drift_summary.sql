-- Per week: the largest non-NULL feature PSI (0.0 when none) and the number of features with
-- PSI strictly above 0.10.
SELECT week, coalesce(max(psi), 0.0)::DOUBLE AS max_psi, count(*) FILTER (WHERE psi > 0.10)::INTEGER AS n_drifted
FROM ({psi_by_week}) GROUP BY week
