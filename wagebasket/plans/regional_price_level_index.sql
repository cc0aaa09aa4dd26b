-- Regional price level against national prices per region and year.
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
, nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), p AS (
  SELECT food_code, year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat GROUP BY food_code, year
)
SELECT ra.region_code, ra.region_name, ra.year, count(*) AS n_foods,
       avg(ra.avg_price / p.avg_price) * 100 AS price_level_index
FROM ra JOIN p USING (food_code, year)
WHERE ra.avg_price IS NOT NULL AND p.avg_price > 0
GROUP BY ra.region_code, ra.region_name, ra.year
