-- The clean production table: first receipt per week and transaction, channel normalised.
SELECT txn_id, week, event_time, received_at, merchant_id,
       lower(trim(channel, ' ')) AS channel, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount_log, hour, target
FROM prod_txns
QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
