-- Valid feed rows, one per observation, with their UTC year.

SELECT DISTINCT obs_id, value, category_code, date_from, date_to, region_code, recorded_at,
       CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year
FROM food_prices
WHERE value IS NOT NULL AND value > 0
  AND category_code IN (SELECT code FROM food_categories)
  AND date_from IS NOT NULL
  AND (region_code IS NULL OR region_code IN (SELECT region_code FROM price_regions))
