-- Stored rows of weeks 1 to 12, as they are.
SELECT * FROM prod_txns WHERE week BETWEEN 1 AND 12
