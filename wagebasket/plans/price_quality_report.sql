-- Quality counts of the raw feed per food code and year.

WITH d AS (SELECT DISTINCT * FROM food_prices), a AS (
  SELECT category_code, CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, count(*) AS n_rows
  FROM food_prices GROUP BY ALL
), b AS (
  SELECT category_code, CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year,
         count(*) AS n_distinct,
         count(*) FILTER (WHERE value IS NULL) AS n_null_value,
         count(*) FILTER (WHERE value <= 0) AS n_nonpositive,
         count(*) FILTER (WHERE region_code IS NOT NULL
                          AND region_code NOT IN (SELECT region_code FROM price_regions)) AS n_unknown_region,
         count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(date_from) > 36 * 86400000000) AS n_late
  FROM d GROUP BY ALL
)
SELECT a.category_code, a.year,
       coalesce(a.category_code IN (SELECT code FROM food_categories), false) AS known_category,
       a.n_rows, b.n_distinct, b.n_null_value, b.n_nonpositive, b.n_unknown_region, b.n_late
FROM a JOIN b ON a.category_code IS NOT DISTINCT FROM b.category_code AND a.year = b.year
