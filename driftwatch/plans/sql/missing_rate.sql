-- Per week and feature: share of missing values beside the reference's share.
WITH batch AS (
    SELECT * FROM prod_txns
    QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
),
b AS (
    SELECT week, feature, value FROM (SELECT week, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM batch)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour))
),
r AS (
    SELECT feature, count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*) AS ref_missing_rate
    FROM (SELECT v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM reference_rows WHERE ref_version = 1)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour)) GROUP BY feature
),
w AS (
    SELECT week, feature, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing
    FROM b GROUP BY week, feature
)
SELECT w.week::INTEGER AS week, w.feature, w.n_rows::BIGINT AS n_rows, w.n_missing::BIGINT AS n_missing,
       w.n_missing / w.n_rows AS missing_rate, r.ref_missing_rate, w.n_missing / w.n_rows - r.ref_missing_rate AS rate_change
FROM w LEFT JOIN r USING (feature)
