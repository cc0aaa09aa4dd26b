-- Trailing three-year mean of each food's national price.
WITH nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), p AS (
  SELECT food_code, year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat GROUP BY food_code, year
)
SELECT a.food_code, a.year, CAST(count(b.avg_price) AS INTEGER) AS n_years, avg(b.avg_price) AS avg_price_3y
FROM p a JOIN p b ON a.food_code = b.food_code AND b.year BETWEEN a.year - 2 AND a.year AND b.avg_price IS NOT NULL
WHERE a.avg_price IS NOT NULL
GROUP BY a.food_code, a.year
