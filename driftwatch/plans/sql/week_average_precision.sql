-- Average precision of the champion's scores per week; tied scores are one step.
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
), steps AS (
    SELECT week, score, count(*) FILTER (WHERE target = 1) AS pos, count(*) AS tot
    FROM j WHERE score IS NOT NULL GROUP BY week, score
), cum AS (
    SELECT *, sum(pos) OVER (PARTITION BY week ORDER BY score DESC) AS cp,
              sum(tot) OVER (PARTITION BY week ORDER BY score DESC) AS ct
    FROM steps
)
SELECT week::INTEGER AS week,
       CASE WHEN sum(pos) > 0 THEN sum(pos * cp / ct) / sum(pos) ELSE 0.0 END::DOUBLE AS pr_auc,
       sum(tot)::BIGINT AS n, sum(pos)::BIGINT AS n_pos
FROM cum GROUP BY week
