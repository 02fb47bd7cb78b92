-- Fractional hour of day from elapsed seconds, non-negative remainder.
WITH card AS (SELECT DISTINCT ON (txn_id) * FROM card_txns ORDER BY txn_id)
SELECT txn_id, time_s, (((time_s % 86400) + 86400) % 86400) / 3600 AS hour FROM card
