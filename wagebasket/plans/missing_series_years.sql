-- Gap years inside each food price series and each industry wage series.

WITH nat AS (
  SELECT DISTINCT category_code AS food_code, CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), s AS (
  SELECT 'food' AS series_kind, CAST(food_code AS VARCHAR) AS series_code, year FROM nat
  UNION
  SELECT 'industry', industry_branch_code, payroll_year FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
), sp AS (SELECT series_kind, series_code, min(year) AS lo, max(year) AS hi FROM s GROUP BY ALL)
SELECT sp.series_kind, sp.series_code, CAST(g.y AS INTEGER) AS missing_year
FROM sp, generate_series(sp.lo, sp.hi) AS g(y)
WHERE g.y > sp.lo AND g.y < sp.hi
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.series_kind = sp.series_kind AND s.series_code = sp.series_code AND s.year = g.y)
