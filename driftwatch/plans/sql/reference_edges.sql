-- Decile edges of every feature of reference version 1: the exact 0, 10, ..., 100 percent
-- percentiles (linear interpolation), distinct values ascending; empty when no values.
WITH ref_long AS (
    SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM (SELECT v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour FROM reference_rows WHERE ref_version = 1)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour))
),
edges AS (
    SELECT feature,
           coalesce(list_sort(list_distinct(
               quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) FILTER (WHERE value IS NOT NULL)
           )), []::DOUBLE[]) AS edges
    FROM ref_long GROUP BY feature
)
SELECT feature, edges, len(edges)::INTEGER AS n_edges FROM edges
