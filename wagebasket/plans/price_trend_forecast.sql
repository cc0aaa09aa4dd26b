-- Least-squares yearly trend of each food's national price and next year's forecast.
WITH nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), p AS (
  SELECT food_code, year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat GROUP BY food_code, year
)
, f AS (
  SELECT food_code, count(*) AS n_years, regr_slope(avg_price, CAST(year AS DOUBLE)) AS slope,
         regr_intercept(avg_price, CAST(year AS DOUBLE)) AS intercept,
         CASE WHEN var_pop(avg_price) = 0 THEN NULL ELSE regr_r2(avg_price, CAST(year AS DOUBLE)) END AS r_squared,
         max(year) AS last_year
  FROM p WHERE avg_price IS NOT NULL GROUP BY food_code
)
SELECT food_code, n_years, slope, intercept, r_squared, last_year, intercept + slope * (last_year + 1) AS forecast
FROM f WHERE n_years >= 3
