-- The ten largest year-over-year national price rises.
WITH nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), p AS (
  SELECT food_code, year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat GROUP BY food_code, year
)
, ch AS (
  SELECT a.food_code, a.year AS year_from, a.avg_price AS price_from, b.avg_price AS price_to,
         (b.avg_price - a.avg_price) / a.avg_price * 100 AS change_pct
  FROM p a JOIN p b ON a.food_code = b.food_code AND b.year = a.year + 1
  WHERE a.avg_price > 0 AND b.avg_price IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY change_pct DESC, food_code, year_from) AS INTEGER) AS rank_no,
       food_code, year_from, price_from, price_to, change_pct
FROM ch ORDER BY change_pct DESC, food_code, year_from LIMIT 10
