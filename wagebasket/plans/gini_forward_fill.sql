-- Each country's yearly Gini with gaps filled from the last known earlier year.

WITH g AS (SELECT country, year, max(gini) AS gini FROM economies GROUP BY country, year)
SELECT country, year, last_value(gini IGNORE NULLS) OVER o AS gini_filled,
       last_value(CASE WHEN gini IS NOT NULL THEN year END IGNORE NULLS) OVER o AS source_year
FROM g
WINDOW o AS (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
