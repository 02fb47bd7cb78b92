-- Per week: stored rows, distinct transactions, labelled transactions and fraud rate.
WITH batch AS (
    SELECT * FROM prod_txns
    QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
), raw AS (SELECT week, count(*) AS n_rows FROM prod_txns GROUP BY week)
SELECT b.week::INTEGER AS week, r.n_rows::BIGINT AS n_rows, count(*)::BIGINT AS n_txn,
       count(b.target)::BIGINT AS n_labelled, avg(b.target)::DOUBLE AS fraud_rate
FROM batch b JOIN raw r USING (week) GROUP BY b.week, r.n_rows
