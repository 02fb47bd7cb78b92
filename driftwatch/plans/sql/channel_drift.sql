-- Chi-square and Jensen-Shannon distance of the cleaned channel mix per week.
WITH batch AS (
    SELECT * FROM prod_txns
    QUALIFY row_number() OVER (PARTITION BY week, txn_id ORDER BY received_at) = 1
),
r AS (SELECT lower(trim(channel, ' ')) AS c, count(*) AS a FROM reference_rows WHERE ref_version = 1 AND channel IS NOT NULL GROUP BY 1),
b AS (SELECT week, lower(trim(channel, ' ')) AS c, count(*) AS b FROM batch WHERE channel IS NOT NULL GROUP BY 1, 2),
weeks AS (SELECT DISTINCT week FROM batch),
grid AS (
    SELECT w.week, x.c FROM weeks w JOIN (SELECT c FROM r UNION SELECT c FROM b) x ON true
    WHERE x.c IN (SELECT c FROM r) OR x.c IN (SELECT c FROM b WHERE b.week = w.week)
),
cells AS (
    SELECT g.week, g.c, coalesce(r.a, 0) AS a, coalesce(b.b, 0) AS b
    FROM grid g LEFT JOIN r USING (c) LEFT JOIN b ON b.week = g.week AND b.c = g.c
),
tot AS (SELECT week, sum(a) AS nr, sum(b) AS nb, count(*) AS k FROM cells GROUP BY week),
t AS (
    SELECT c.*, t.nr, t.nb, t.k, c.a / t.nr AS p, c.b / t.nb AS q,
           t.nr * (c.a + c.b) / (t.nr + t.nb) AS er, t.nb * (c.a + c.b) / (t.nr + t.nb) AS eb
    FROM cells c JOIN tot t USING (week) WHERE t.nr > 0 AND t.nb > 0
),
s AS (
    SELECT week, any_value(k) AS k, sum((a - er) ^ 2 / er + (b - eb) ^ 2 / eb) AS chi2,
           sqrt(greatest(0, sum(0.5 * CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                              + 0.5 * CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END))) AS js
    FROM t GROUP BY week
)
SELECT w.week::INTEGER AS week, s.k::INTEGER AS n_categories, s.chi2::DOUBLE AS chi2, (s.k - 1)::INTEGER AS dof,
       s.js::DOUBLE AS js, s.js >= 0.1 AS drifted
FROM weeks w LEFT JOIN s USING (week)
