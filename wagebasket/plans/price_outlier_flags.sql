-- Observations with a robust z-score above 10 within their food and year.

WITH obs AS (
  SELECT DISTINCT obs_id, category_code, CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE value IS NOT NULL AND category_code IN (SELECT code FROM food_categories)
), m AS (
  SELECT category_code, year, median(CAST(value AS DOUBLE)) AS m FROM obs GROUP BY category_code, year
), d AS (
  SELECT obs.*, m.m, abs(CAST(obs.value AS DOUBLE) - m.m) AS dev FROM obs JOIN m USING (category_code, year)
), mad AS (
  SELECT category_code, year, median(dev) AS mad FROM d GROUP BY category_code, year
)
SELECT obs_id, category_code, year, value, m AS median_value, mad, dev / NULLIF(mad, 0) AS robust_z
FROM d JOIN mad USING (category_code, year)
WHERE dev / NULLIF(mad, 0) > 10
