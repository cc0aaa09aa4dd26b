-- Valid, unambiguous country indicators, one row per country and year.

WITH d AS (SELECT DISTINCT * FROM economies), v AS (
  SELECT * FROM d
  WHERE country IS NOT NULL AND year IS NOT NULL AND (gdp IS NULL OR gdp >= 0)
    AND (population IS NULL OR population >= 0) AND (gini IS NULL OR gini BETWEEN 0 AND 100)
), k AS (SELECT country, year FROM v GROUP BY country, year HAVING count(*) = 1)
SELECT v.country, v.year, v.gdp, v.population, v.gini, v.fertility, v.taxes
FROM v JOIN k ON v.country = k.country AND v.year = k.year
