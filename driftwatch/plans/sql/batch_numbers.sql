-- Weekly batch from the event date, beside the delivered week.
SELECT txn_id, received_at, week,
       (floor((CAST(event_time AS DATE) - DATE '2024-01-01') / 7) + 1)::INTEGER AS batch,
       (floor((CAST(event_time AS DATE) - DATE '2024-01-01') / 7) + 1) = week AS matches
FROM prod_txns
