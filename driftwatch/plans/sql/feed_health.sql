-- Per week: stored rows, exact copies, re-sent transactions and late first receipts.
WITH r AS (
    SELECT week, txn_id, received_at, count(*) AS n, any_value(event_time) AS event_time
    FROM prod_txns GROUP BY week, txn_id, received_at
),
t AS (
    SELECT week, txn_id, sum(n) AS rows_, count(*) AS receipts, arg_min(event_time, received_at) AS event_time,
           min(received_at) AS first_received
    FROM r GROUP BY week, txn_id
)
SELECT week::INTEGER AS week, sum(rows_)::BIGINT AS n_rows, count(*)::BIGINT AS n_txn,
       sum(rows_ - receipts)::BIGINT AS n_copies, count(*) FILTER (WHERE receipts > 1)::BIGINT AS n_resent,
       count(*) FILTER (WHERE (CAST(first_received AS DATE) - CAST(event_time AS DATE)) >= 8)::BIGINT AS n_late,
       count(*) FILTER (WHERE (CAST(first_received AS DATE) - CAST(event_time AS DATE)) >= 8) / count(*) AS late_share
FROM t GROUP BY week
