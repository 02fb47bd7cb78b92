-- Per week, feature with at least two reference-1 edges and bin: batch count (first receipt
-- per txn_id, missing values dropped), non-missing batch size, smoothed shares, values outside.
WITH batch AS (
    SELECT * FROM prod_txns
    QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
),
batch_long AS (
    SELECT week, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM (SELECT week, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM batch)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour))
),
profile AS (
    SELECT * FROM ({reference_profiles}) WHERE ref_version = 1
),
batch_binned AS (
    SELECT b.week, b.feature, b.value, p.bin
    FROM batch_long b
    LEFT JOIN profile p
      ON p.feature = b.feature AND b.value >= p.lo
     AND (b.value < p.hi OR (b.value = p.hi AND p.bin = (SELECT max(bin) FROM profile q WHERE q.feature = p.feature)))
),
sizes AS (
    SELECT week, feature, count(value) AS n_batch FROM batch_long GROUP BY week, feature
),
counts AS (
    SELECT week, feature, bin, count(*) AS batch_count FROM batch_binned WHERE bin IS NOT NULL GROUP BY ALL
),
cells AS (
    SELECT s.week, p.feature, p.bin, p.lo, p.hi, coalesce(c.batch_count, 0) AS batch_count, s.n_batch, p.ref_share
    FROM sizes s JOIN profile p ON p.feature = s.feature
    LEFT JOIN counts c ON c.week = s.week AND c.feature = p.feature AND c.bin = p.bin
)
SELECT week::INTEGER AS week, feature, bin, lo, hi, batch_count::BIGINT AS batch_count, n_batch::BIGINT AS n_batch,
       CASE WHEN n_batch = 0 THEN NULL ELSE batch_count / n_batch + 0.0001 END AS batch_share,
       ref_share,
       (n_batch - sum(batch_count) OVER (PARTITION BY week, feature))::BIGINT AS n_outside
FROM cells
