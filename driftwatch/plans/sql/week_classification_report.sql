-- Per-class precision, recall, F1 and support with accuracy and averages per week.
WITH batch AS (
    SELECT * FROM prod_txns
    QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
), served AS (
    SELECT txn_id,
           arg_max(predicted, scored_at) FILTER (WHERE predicted IS NOT NULL) AS predicted,
           arg_max(score, scored_at) FILTER (WHERE score IS NOT NULL) AS score
    FROM served_scores WHERE model_version = 'gbt-2023.12' GROUP BY txn_id
), j AS (
    SELECT b.week, b.txn_id, b.target, s.predicted, s.score
    FROM batch b JOIN served s USING (txn_id) WHERE b.target IS NOT NULL
), c AS (
    SELECT week, count(*) FILTER (WHERE target = 1 AND predicted = 1) AS tp,
           count(*) FILTER (WHERE target = 0 AND predicted = 1) AS fp,
           count(*) FILTER (WHERE target = 1 AND predicted = 0) AS fn,
           count(*) FILTER (WHERE target = 0 AND predicted = 0) AS tn, count(*) AS n
    FROM j WHERE predicted IS NOT NULL GROUP BY week
), k AS (
    SELECT week, n, tp, tn,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
           CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
           CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) ELSE 0 END AS f0, tn + fp AS s0,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
           CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1, tp + fn AS s1
    FROM c
)
SELECT week::INTEGER AS week, 'Legit' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support FROM k
UNION ALL SELECT week::INTEGER, 'Fraud', p1, r1, f1, s1::BIGINT FROM k
UNION ALL SELECT week::INTEGER, 'accuracy', NULL, NULL, (tp + tn) / n, n::BIGINT FROM k
UNION ALL SELECT week::INTEGER, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM k
UNION ALL SELECT week::INTEGER, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n::BIGINT FROM k
