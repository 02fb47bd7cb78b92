-- Training-split legitimate per fraud transactions.
WITH card AS (SELECT DISTINCT ON (txn_id) * FROM card_txns ORDER BY txn_id), h AS (
    SELECT txn_id, class, ('0x' || left(md5('42:' || txn_id::VARCHAR), 8))::UBIGINT AS h FROM card
), q AS (SELECT class, round(count(*) * 0.2) AS k FROM card GROUP BY class),
s AS (
    SELECT h.txn_id, h.class,
           CASE WHEN row_number() OVER (PARTITION BY h.class ORDER BY h.h, h.txn_id) <= q.k THEN 'test' ELSE 'train' END AS split
    FROM h JOIN q USING (class)
)
SELECT count(*) FILTER (WHERE class = 0)::BIGINT AS n_negative, count(*) FILTER (WHERE class = 1)::BIGINT AS n_positive,
       CASE WHEN count(*) FILTER (WHERE class = 1) > 0
            THEN count(*) FILTER (WHERE class = 0) / count(*) FILTER (WHERE class = 1) END::DOUBLE AS pos_weight
FROM s WHERE split = 'train'
