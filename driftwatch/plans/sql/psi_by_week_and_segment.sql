-- PSI of every feature per week and channel, and per week and merchant tier, against the
-- whole reference version 1.
WITH first_rows AS (
    SELECT * FROM prod_txns
    QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
),
tiers AS (SELECT merchant_id, min(tier) AS tier FROM merchants GROUP BY merchant_id),
batch AS (
    SELECT f.*, 'channel' AS dimension, coalesce(lower(trim(channel)), 'unknown') AS segment FROM first_rows f
    UNION ALL
    SELECT f.*, 'merchant_tier', coalesce(lower(trim(tier)), 'unknown') FROM first_rows f LEFT JOIN tiers USING (merchant_id)
),
ref_long AS (
    SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM (SELECT v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM reference_rows WHERE ref_version = 1)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour))
),
batch_long AS (
    SELECT week, dimension, segment, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM (SELECT week, dimension, segment, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM batch)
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
    SELECT b.week, b.dimension, b.segment, b.feature, b.value,
           CASE WHEN len(e.e) < 2 OR b.value IS NULL THEN NULL
                WHEN len(list_filter(e.e, lambda x: x <= b.value)) = 0 THEN NULL
                WHEN len(list_filter(e.e, lambda x: x <= b.value)) < len(e.e) THEN len(list_filter(e.e, lambda x: x <= b.value))
                WHEN b.value = e.e[len(e.e)] THEN len(e.e) - 1 END AS bin
    FROM batch_long b LEFT JOIN edges e USING (feature)
),
n_batch AS (
    SELECT week, dimension, segment, feature, count(value) AS n_batch FROM batch_binned GROUP BY week, dimension, segment, feature
),
cells AS (
    SELECT n.week, n.dimension, n.segment, p.feature, p.bin, p.ref_share,
           (SELECT count(*) FROM batch_binned bb WHERE bb.week = n.week AND bb.dimension = n.dimension AND bb.segment = n.segment AND bb.feature = p.feature AND bb.bin = p.bin) / n.n_batch + 0.0001 AS batch_share
    FROM n_batch n JOIN profile p ON p.feature = n.feature
    WHERE n.n_batch > 0
),
psi AS (
    SELECT week, dimension, segment, feature, sum((batch_share - ref_share) * ln(batch_share / ref_share)) AS psi
    FROM cells GROUP BY week, dimension, segment, feature
)
SELECT n.week::INTEGER AS week, n.dimension, n.segment, n.feature,
       CASE WHEN coalesce(len(e.e), 0) < 2 THEN 0.0
            WHEN n.n_batch = 0 THEN NULL
            ELSE p.psi END::DOUBLE AS psi,
       n.n_batch::BIGINT AS n_batch
FROM n_batch n LEFT JOIN edges e USING (feature) LEFT JOIN psi p
  ON p.week = n.week AND p.dimension = n.dimension AND p.segment = n.segment AND p.feature = n.feature
