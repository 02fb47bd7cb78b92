-- Champion and challenger on shared labelled transactions, overall and per reference bin of four features.
WITH batch AS (
    SELECT * FROM prod_txns
    QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
),
sc AS (
    SELECT txn_id, model_version, arg_max(score, scored_at) AS score, arg_max(predicted, scored_at) AS predicted
    FROM served_scores WHERE score IS NOT NULL AND model_version IN ('gbt-2023.12', 'gbt-2024.06')
    GROUP BY txn_id, model_version
),
both_ AS (SELECT txn_id FROM sc GROUP BY txn_id HAVING count(DISTINCT model_version) = 2),
hold AS (SELECT b.* FROM batch b JOIN both_ USING (txn_id) WHERE b.target IS NOT NULL),
ref_long AS (
    SELECT feature, value FROM (SELECT v14, v10, v4, amount_log FROM reference_rows WHERE ref_version = 1)
    UNPIVOT (value FOR feature IN (v14, v10, v4, amount_log)) WHERE NOT isnan(value)
),
edges AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
    FROM ref_long GROUP BY feature
),
hl AS (
    SELECT txn_id, feature, value FROM (SELECT txn_id, v14, v10, v4, amount_log FROM hold)
    UNPIVOT (value FOR feature IN (v14, v10, v4, amount_log)) WHERE NOT isnan(value)
),
binned AS (
    SELECT h.txn_id, h.feature,
           CASE WHEN len(e.e) < 2 THEN NULL
                WHEN len(list_filter(e.e, lambda x: x <= h.value)) = 0 THEN NULL
                WHEN len(list_filter(e.e, lambda x: x <= h.value)) < len(e.e) THEN len(list_filter(e.e, lambda x: x <= h.value))
                WHEN h.value = e.e[len(e.e)] THEN len(e.e) - 1 END AS bin
    FROM hl h JOIN edges e USING (feature)
),
seg AS (
    SELECT txn_id, 'all' AS segment FROM hold
    UNION ALL SELECT txn_id, feature || ':' || bin FROM binned WHERE bin IS NOT NULL
),
rows_ AS (
    SELECT s.segment, c.model_version, h.target, c.score, c.predicted
    FROM seg s JOIN hold h USING (txn_id) JOIN sc c USING (txn_id)
),
conf AS (
    SELECT segment, model_version, count(*) AS n,
           count(*) FILTER (WHERE target = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE target = 0 AND predicted = 1) AS fp,
           count(*) FILTER (WHERE target = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE target = 0 AND predicted = 0) AS tn
    FROM rows_ GROUP BY segment, model_version
),
f1 AS (
    SELECT segment, model_version, n,
           ((CASE WHEN tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END)
            + (CASE WHEN tn + fp + fn > 0 THEN 2.0 * tn / (2 * tn + fp + fn) ELSE 0 END))
           / nullif((tp + fp + fn > 0)::INT + (tn + fp + fn > 0)::INT, 0) AS f1
    FROM conf
),
steps AS (
    SELECT segment, model_version, score, count(*) FILTER (WHERE target = 1) AS pos, count(*) AS tot
    FROM rows_ GROUP BY segment, model_version, score
),
cum AS (
    SELECT *, sum(pos) OVER w AS cp, sum(tot) OVER w AS ct FROM steps
    WINDOW w AS (PARTITION BY segment, model_version ORDER BY score DESC)
),
ap AS (
    SELECT segment, model_version, CASE WHEN sum(pos) > 0 THEN sum(pos * cp / ct) / sum(pos) ELSE 0.0 END AS pr_auc
    FROM cum GROUP BY segment, model_version
),
overall AS (
    SELECT coalesce(bool_and(b.f1 > a.f1 AND bp.pr_auc > ap_a.pr_auc), false) AS promote
    FROM f1 a JOIN f1 b ON a.segment = 'all' AND b.segment = 'all' AND a.model_version = 'gbt-2023.12' AND b.model_version = 'gbt-2024.06'
    JOIN ap ap_a ON ap_a.segment = 'all' AND ap_a.model_version = 'gbt-2023.12'
    JOIN ap bp ON bp.segment = 'all' AND bp.model_version = 'gbt-2024.06'
)
SELECT f.segment, f.model_version, f.n::BIGINT AS n, f.f1::DOUBLE AS f1, ap.pr_auc::DOUBLE AS pr_auc,
       (SELECT promote FROM overall) AS promote
FROM f1 f JOIN ap USING (segment, model_version)
