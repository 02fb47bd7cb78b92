-- Episodes of consecutive drifted weeks per feature among the weeks present.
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
cells AS (
    SELECT n.week, p.feature, p.bin, p.ref_share,
           (SELECT count(*) FROM batch_binned bb WHERE bb.week = n.week AND bb.feature = p.feature AND bb.bin = p.bin) / n.n_batch + 0.0001 AS batch_share
    FROM n_batch n JOIN profile p ON p.feature = n.feature
    WHERE n.n_batch > 0
),
psi AS (
    SELECT week, feature, sum((batch_share - ref_share) * ln(batch_share / ref_share)) AS psi
    FROM cells GROUP BY week, feature
),
psi_rows AS (
    SELECT n.week, n.feature,
           CASE WHEN coalesce(len(e.e), 0) < 2 THEN 0.0 WHEN n.n_batch = 0 THEN NULL ELSE p.psi END AS psi
    FROM n_batch n LEFT JOIN edges e USING (feature) LEFT JOIN psi p USING (week, feature)
),
idx AS (SELECT week, row_number() OVER (ORDER BY week) AS i FROM (SELECT DISTINCT week FROM prod_txns)),
f AS (
    SELECT p.*, x.i, coalesce(p.psi >= 0.10, false) AS drifted,
           coalesce(max((p.psi < 0.10)::INT) OVER (PARTITION BY p.feature ORDER BY x.i ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) = 1 AS calm_later
    FROM psi_rows p JOIN idx x USING (week)
),
r AS (SELECT *, i - row_number() OVER (PARTITION BY feature ORDER BY i) AS grp FROM f WHERE drifted),
e AS (
    SELECT feature, min(week) AS start_week, max(week) AS end_week, count(*) AS n_weeks, max(psi) AS peak_psi,
           arg_max(calm_later, week) AS calm_after
    FROM r GROUP BY feature, grp
)
SELECT feature, start_week::INTEGER AS start_week, end_week::INTEGER AS end_week, n_weeks::INTEGER AS n_weeks, peak_psi,
       CASE WHEN n_weeks >= 3 THEN 'sustained' WHEN n_weeks = 1 AND calm_after THEN 'spike' ELSE 'watching' END AS kind
FROM e
