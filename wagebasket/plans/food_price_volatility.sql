-- Mean, sample deviation and largest absolute yearly change per food.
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
  SELECT a.food_code, (b.avg_price - a.avg_price) / a.avg_price * 100 AS c
  FROM p a JOIN p b ON a.food_code = b.food_code AND b.year = a.year + 1
  WHERE a.avg_price IS NOT NULL AND b.avg_price IS NOT NULL AND a.avg_price <> 0
)
SELECT food_code, count(*) AS n_changes, avg(c) AS mean_change_pct, stddev_samp(c) AS stdev_change_pct,
       max(abs(c)) AS max_abs_change_pct
FROM ch GROUP BY food_code
