-- ln(1 + amount) per historical transaction; NULL at or below -1.
WITH card AS (SELECT DISTINCT ON (txn_id) * FROM card_txns ORDER BY txn_id)
SELECT txn_id, amount, CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log FROM card
