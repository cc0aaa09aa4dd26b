-- Mean price per food, normalised region and year.
WITH reg AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, upper(trim(region_code)) AS region_code, value
  FROM food_prices
  WHERE region_code IS NOT NULL AND category_code IN (SELECT code FROM food_categories)
), ra AS (
  SELECT r.year, r.food_code, r.region_code, pr.name AS region_name,
         CAST(sum(r.value) AS DOUBLE) / NULLIF(count(r.value), 0) AS avg_price, count(*) AS n_obs
  FROM reg r JOIN price_regions pr ON pr.region_code = r.region_code
  GROUP BY r.year, r.food_code, r.region_code, pr.name
)
SELECT year, food_code, region_code, region_name, avg_price, n_obs FROM ra
