-- Per reference version, feature and decile bin: bounds, non-missing reference count and
-- smoothed share (count / n_ref + 0.0001); features with fewer than two edges have no bins.
WITH ref_long AS (
    SELECT ref_version, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM (SELECT ref_version, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM reference_rows)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour))
),
edges AS (
    SELECT ref_version, feature,
           list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e,
           count(value) AS n_ref
    FROM ref_long WHERE value IS NOT NULL GROUP BY ref_version, feature
),
binned AS (
    SELECT r.ref_version, r.feature,
           CASE WHEN len(list_filter(e.e, lambda x: x <= r.value)) = 0 THEN NULL
                WHEN len(list_filter(e.e, lambda x: x <= r.value)) < len(e.e) THEN len(list_filter(e.e, lambda x: x <= r.value))
                WHEN r.value = e.e[len(e.e)] THEN len(e.e) - 1 END AS bin
    FROM ref_long r JOIN edges e USING (ref_version, feature)
    WHERE r.value IS NOT NULL AND len(e.e) >= 2
),
counts AS (
    SELECT ref_version, feature, bin, count(*) AS ref_count FROM binned WHERE bin IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT ref_version, feature, n_ref, e, unnest(range(1, len(e))) AS bin FROM edges WHERE len(e) >= 2
)
SELECT g.ref_version::INTEGER AS ref_version, g.feature, g.bin::INTEGER AS bin,
       g.e[g.bin] AS lo, g.e[g.bin + 1] AS hi,
       coalesce(c.ref_count, 0)::BIGINT AS ref_count, g.n_ref::BIGINT AS n_ref,
       coalesce(c.ref_count, 0) / g.n_ref + 0.0001 AS ref_share
FROM grid g LEFT JOIN counts c USING (ref_version, feature, bin)
