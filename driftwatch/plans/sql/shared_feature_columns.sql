-- Reference feature columns the production table also has, with position and type.
SELECT r.column_name AS feature, r.ordinal_position::INTEGER AS position,
       CASE lower(r.data_type) WHEN 'varchar' THEN 'string' ELSE lower(r.data_type) END AS data_type
FROM information_schema.columns r
WHERE r.table_name = 'reference_rows'
  AND r.column_name NOT IN ('ref_row_id', 'ref_version', 'created_at', 'target')
  AND r.column_name IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'prod_txns')
