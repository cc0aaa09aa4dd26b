-- Seasonal index per food and month.

WITH nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', date_from)) AS INTEGER) AS month, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), m AS (
  SELECT food_code, year, month, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat GROUP BY food_code, year, month
), y AS (
  SELECT food_code, year, avg(avg_price) AS ym FROM m GROUP BY food_code, year
)
SELECT m.food_code, m.month, count(*) AS n_years, avg(m.avg_price / y.ym) * 100 AS seasonal_index
FROM m JOIN y USING (food_code, year)
WHERE m.avg_price IS NOT NULL AND y.ym > 0
GROUP BY m.food_code, m.month
