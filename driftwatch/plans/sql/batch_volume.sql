-- Every week from the lowest to the highest present, flagged absent, short or ok.
WITH s AS (SELECT week, count(DISTINCT txn_id) AS n FROM prod_txns GROUP BY week),
med AS (SELECT min(week) AS lo, max(week) AS hi, median(n) AS m FROM s),
e AS (SELECT unnest(range(lo, hi + 1)) AS week, m FROM med)
SELECT e.week::INTEGER AS week, coalesce(s.n, 0)::BIGINT AS n_txn, e.m::DOUBLE AS median_txn,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'absent' WHEN coalesce(s.n, 0) < 0.5 * e.m THEN 'short' ELSE 'ok' END AS flag
FROM e LEFT JOIN s USING (week)
