-- Mean national price per food and year over distinct observations of known foods.
WITH nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), p AS (
  SELECT food_code, year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat GROUP BY food_code, year
)
SELECT p.year, p.food_code, c.name AS food_name, c.price_value AS unit_size, c.price_unit AS unit, p.avg_price
FROM p JOIN food_categories c ON c.code = p.food_code
