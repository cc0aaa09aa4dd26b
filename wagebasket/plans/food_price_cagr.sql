-- Compound yearly national price change per food, first to last priced year.
WITH nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), p AS (
  SELECT food_code, year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat GROUP BY food_code, year
)
, k AS (
  SELECT food_code, min(year) AS fy, max(year) AS ly, arg_min(avg_price, year) AS pf, arg_max(avg_price, year) AS pl
  FROM p WHERE avg_price IS NOT NULL GROUP BY food_code
)
SELECT k.food_code, c.name AS food_name, fy AS first_year, ly AS last_year, pf AS price_first, pl AS price_last,
       CASE WHEN ly > fy AND pf > 0 AND pl > 0 THEN (pow(pl / pf, 1.0 / (ly - fy)) - 1) * 100 END AS cagr_pct
FROM k JOIN food_categories c ON c.code = k.food_code
