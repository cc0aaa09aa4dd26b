-- Unweighted price index per year against the earliest priced year.
WITH nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), p AS (
  SELECT food_code, year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat GROUP BY food_code, year
)
, base AS (SELECT min(year) AS y FROM p WHERE avg_price IS NOT NULL)
, bp AS (SELECT food_code, avg_price AS bp FROM p WHERE year = (SELECT y FROM base) AND avg_price > 0)
SELECT p.year, count(*) AS n_foods, avg(p.avg_price / bp.bp) * 100 AS price_index
FROM p JOIN bp USING (food_code)
WHERE p.avg_price IS NOT NULL
GROUP BY p.year
