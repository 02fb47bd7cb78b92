-- Stress-test shift magnitude and phase per week present.
WITH w AS (SELECT DISTINCT week FROM prod_txns), m AS (
    SELECT week, CASE WHEN week <= 4 THEN 0.0 WHEN week <= 8 THEN 0.15 * (week - 4)
                      ELSE 0.60 + 0.25 * (week - 8) END::DOUBLE AS magnitude FROM w
)
SELECT week::INTEGER AS week, magnitude,
       CASE WHEN magnitude = 0 THEN 'none' WHEN magnitude <= 0.60 + 1e-12 THEN 'gradual' ELSE 'severe' END AS phase
FROM m
