-- PSI of each week against the pooled three previous weeks, on reference version 1's edges.
WITH batch AS (
    SELECT * FROM prod_txns
    QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
),
ref_long AS (
    SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM (SELECT v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM reference_rows WHERE ref_version = 1)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour))
),
batch_long AS (
    SELECT week, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM (SELECT week, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM batch)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour))
),
edges AS (
    SELECT feature,
           list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e,
           count(value) AS n_ref
    FROM ref_long WHERE value IS NOT NULL GROUP BY feature
),
ref_binned AS (
    SELECT r.feature,
           CASE WHEN len(list_filter(e.e, lambda x: x <= r.value)) = 0 THEN NULL
                WHEN len(list_filter(e.e, lambda x: x <= r.value)) < len(e.e) THEN len(list_filter(e.e, lambda x: x <= r.value))
                WHEN r.value = e.e[len(e.e)] THEN len(e.e) - 1 END AS bin
    FROM ref_long r JOIN edges e USING (feature) WHERE r.value IS NOT NULL AND len(e.e) >= 2
),
profile AS (
    SELECT g.feature, g.bin, g.n_ref,
           coalesce((SELECT count(*) FROM ref_binned rb WHERE rb.feature = g.feature AND rb.bin = g.bin), 0) / g.n_ref + 0.0001 AS ref_share
    FROM (SELECT feature, n_ref, unnest(range(1, len(e))) AS bin FROM edges WHERE len(e) >= 2) g
),
batch_binned AS (
    SELECT b.week, b.feature, b.value,
           CASE WHEN len(e.e) < 2 OR b.value IS NULL THEN NULL
                WHEN len(list_filter(e.e, lambda x: x <= b.value)) = 0 THEN NULL
                WHEN len(list_filter(e.e, lambda x: x <= b.value)) < len(e.e) THEN len(list_filter(e.e, lambda x: x <= b.value))
                WHEN b.value = e.e[len(e.e)] THEN len(e.e) - 1 END AS bin
    FROM batch_long b LEFT JOIN edges e USING (feature)
),
n_batch AS (
    SELECT week, feature, count(value) AS n_batch FROM batch_binned GROUP BY week, feature
),
weeks AS (SELECT DISTINCT week FROM batch),
base_n AS (
    SELECT w.week, b.feature, count(b.value) AS n_baseline
    FROM weeks w JOIN batch_binned b ON b.week BETWEEN w.week - 3 AND w.week - 1
    GROUP BY w.week, b.feature
),
grid AS (
    SELECT bn.week, bn.feature, bn.n_baseline, n.n_batch, unnest(range(1, len(e.e))) AS bin
    FROM base_n bn JOIN n_batch n USING (week, feature) JOIN edges e USING (feature) WHERE len(e.e) >= 2
),
cells AS (
    SELECT g.week, g.feature, g.bin,
           (SELECT count(*) FROM batch_binned bb WHERE bb.week = g.week AND bb.feature = g.feature AND bb.bin = g.bin) / g.n_batch + 0.0001 AS c,
           (SELECT count(*) FROM batch_binned bb WHERE bb.week BETWEEN g.week - 3 AND g.week - 1 AND bb.feature = g.feature AND bb.bin = g.bin) / g.n_baseline + 0.0001 AS b
    FROM grid g WHERE g.n_batch > 0 AND g.n_baseline > 0
),
psi AS (SELECT week, feature, sum((c - b) * ln(c / b)) AS psi FROM cells GROUP BY week, feature)
SELECT bn.week::INTEGER AS week, bn.feature,
       CASE WHEN coalesce(len(e.e), 0) < 2 THEN 0.0 WHEN n.n_batch = 0 THEN NULL ELSE coalesce(p.psi, 0.0) END::DOUBLE AS psi,
       bn.n_baseline::BIGINT AS n_baseline
FROM base_n bn JOIN n_batch n USING (week, feature) LEFT JOIN edges e USING (feature) LEFT JOIN psi p USING (week, feature)
WHERE bn.n_baseline > 0
