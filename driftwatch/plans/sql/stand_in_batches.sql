-- 5000 transactions drawn without replacement for each of batches 1 to 12.
WITH card AS (SELECT DISTINCT ON (txn_id) * FROM card_txns ORDER BY txn_id), b AS (SELECT unnest(range(1, 13)) AS batch), h AS (
    SELECT b.batch, c.txn_id, ('0x' || left(md5('42:' || b.batch::VARCHAR || ':' || c.txn_id::VARCHAR), 8))::UBIGINT AS h
    FROM b, card c
)
SELECT batch::INTEGER AS batch, txn_id FROM h
QUALIFY row_number() OVER (PARTITION BY batch ORDER BY h, txn_id) <= 5000
