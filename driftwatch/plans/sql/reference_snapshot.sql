-- Size and fraud count of the training split stored as the next reference version.
WITH card AS (SELECT DISTINCT ON (txn_id) * FROM card_txns ORDER BY txn_id),
h AS (SELECT txn_id, class, ('0x' || left(md5('42:' || txn_id::VARCHAR), 8))::UBIGINT AS h FROM card),
q AS (SELECT class, round(count(*) * 0.2) AS k FROM card GROUP BY class),
s AS (
    SELECT h.txn_id, h.class,
           row_number() OVER (PARTITION BY h.class ORDER BY h.h, h.txn_id) <= q.k AS is_test
    FROM h JOIN q USING (class)
)
SELECT (SELECT max(ref_version) + 1 FROM reference_rows)::INTEGER AS ref_version,
       count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE class = 1)::BIGINT AS n_fraud
FROM s WHERE NOT is_test
