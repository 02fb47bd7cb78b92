-- Two-sample KS statistic and asymptotic p-value per week and feature (brute force over all points).
WITH batch AS (
    SELECT * FROM prod_txns
    QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
),
ref_long AS (
    SELECT feature, value FROM (SELECT v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM reference_rows WHERE ref_version = 1)
    UNPIVOT (value FOR feature IN (v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour)) WHERE NOT isnan(value)
),
batch_all AS (
    SELECT week, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM (SELECT week, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM batch) UNPIVOT INCLUDE NULLS (value FOR feature IN (v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour))
),
pairs AS (SELECT week, feature, count(value) AS n_batch FROM batch_all GROUP BY week, feature),
ref_n AS (SELECT feature, count(*) AS n_ref, stddev_pop(value) AS sd FROM ref_long GROUP BY feature),
weeks AS (SELECT DISTINCT week FROM batch),
pts AS (
    SELECT w.week, r.feature, r.value, 1 AS is_ref FROM ref_long r CROSS JOIN weeks w
    UNION ALL SELECT week, feature, value, 0 FROM batch_all WHERE value IS NOT NULL
),
agg AS (SELECT week, feature, value, sum(is_ref) AS rc, sum(1 - is_ref) AS bc FROM pts GROUP BY week, feature, value),
cdf AS (
    SELECT week, feature, value,
           sum(rc) OVER w / sum(rc) OVER (PARTITION BY week, feature) AS fr,
           sum(bc) OVER w / sum(bc) OVER (PARTITION BY week, feature) AS fb,
           lead(value) OVER w - value AS gap
    FROM agg WINDOW w AS (PARTITION BY week, feature ORDER BY value)
),
d AS (SELECT week, feature, max(abs(fr - fb)) AS d FROM cdf GROUP BY week, feature),
j AS (
    SELECT p.week, p.feature, r.n_ref, p.n_batch,
           CASE WHEN p.n_batch > 0 AND coalesce(r.n_ref, 0) > 0 THEN d.d END AS d
    FROM pairs p LEFT JOIN ref_n r USING (feature) LEFT JOIN d USING (week, feature)
),
lam AS (SELECT *, d * sqrt(n_ref * n_batch / (n_ref + n_batch)) AS lam FROM j),
pv AS (
    SELECT week, feature,
           CASE WHEN lam < 0.2 THEN 1.0
                ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(pow(-1.0, k - 1) * exp(-2.0 * k * k * lam * lam)) FROM range(1, 101) t(k)))) END AS p
    FROM lam WHERE d IS NOT NULL
)
SELECT l.week::INTEGER AS week, l.feature, l.d::DOUBLE AS d, pv.p::DOUBLE AS p_value, pv.p < 0.05 AS drifted,
       coalesce(l.n_ref, 0)::BIGINT AS n_ref, l.n_batch::BIGINT AS n_batch
FROM lam l LEFT JOIN pv USING (week, feature)
