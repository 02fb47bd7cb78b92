-- The model's feature table: v1..v28, amount_log, hour and the label.
WITH card AS (SELECT DISTINCT ON (txn_id) * FROM card_txns ORDER BY txn_id)
SELECT txn_id, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
       (((time_s % 86400) + 86400) % 86400) / 3600 AS hour,
       class::INTEGER AS target
FROM card
