-- PSI of the champion's served scores per week against weeks 1 to 4.
WITH batch AS (
    SELECT * FROM prod_txns
    QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
),
served AS (
    SELECT txn_id, arg_max(score, scored_at) FILTER (WHERE score IS NOT NULL) AS score
    FROM served_scores WHERE model_version = 'gbt-2023.12' GROUP BY txn_id
    HAVING count(*) FILTER (WHERE score IS NOT NULL OR predicted IS NOT NULL) > 0
),
batch_long AS (
    SELECT b.week, 'score' AS feature, CASE WHEN isnan(s.score) THEN NULL ELSE s.score END AS value
    FROM batch b JOIN served s USING (txn_id)
),
ref_long AS (SELECT feature, value FROM batch_long WHERE week <= 4),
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
)
SELECT n.week::INTEGER AS week,
       CASE WHEN coalesce(len(e.e), 0) < 2 THEN 0.0 WHEN n.n_batch = 0 THEN NULL ELSE p.psi END::DOUBLE AS psi,
       n.n_batch::BIGINT AS n_scored,
       CASE WHEN (CASE WHEN coalesce(len(e.e), 0) < 2 THEN 0.0 WHEN n.n_batch = 0 THEN NULL ELSE p.psi END) >= 0.20 THEN 'CRITICAL'
            WHEN (CASE WHEN coalesce(len(e.e), 0) < 2 THEN 0.0 WHEN n.n_batch = 0 THEN NULL ELSE p.psi END) >= 0.10 THEN 'WARNING'
            ELSE 'OK' END AS status
FROM n_batch n LEFT JOIN edges e USING (feature) LEFT JOIN psi p USING (week, feature)
