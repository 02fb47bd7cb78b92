-- The per-feature drift report of the highest week present in the production rows.
SELECT * FROM ({week_feature_report}) WHERE week = (SELECT max(week) FROM prod_txns)
