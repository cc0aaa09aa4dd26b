-- Mean national price per food and UTC calendar month.

WITH nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', date_from)) AS INTEGER) AS month, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
)
SELECT food_code, year, month, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price, count(*) AS n_obs
FROM nat GROUP BY food_code, year, month
