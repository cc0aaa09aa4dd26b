-- Year-over-year change of each food's price within each region.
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
, k AS (SELECT * FROM ra WHERE avg_price IS NOT NULL)
SELECT a.food_code, a.region_code, a.year AS year_from, b.year AS year_to, a.avg_price AS price_from,
       b.avg_price AS price_to, (b.avg_price - a.avg_price) / NULLIF(a.avg_price, 0) * 100 AS change_pct
FROM k a JOIN k b ON a.food_code = b.food_code AND a.region_code = b.region_code AND b.year = a.year + 1
