-- Macro F1 of the champion's decisions per week.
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
)
SELECT week::INTEGER AS week,
       ((CASE WHEN tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END)
        + (CASE WHEN tn + fp + fn > 0 THEN 2.0 * tn / (2 * tn + fp + fn) ELSE 0 END))
       / ((tp + fp + fn > 0)::INT + (tn + fp + fn > 0)::INT) AS f1,
       n::BIGINT AS n
FROM c
