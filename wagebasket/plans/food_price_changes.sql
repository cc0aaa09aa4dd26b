-- Year-over-year change of each food's price, paired by name, sorted by the unrounded change.
WITH nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), p AS (
  SELECT food_code, year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat GROUP BY food_code, year
), w AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
), g AS (
  SELECT year, max(gdp) AS gdp FROM economies WHERE lower(country) = 'varnesia' GROUP BY year
), panel AS (
  SELECT p.year, g.gdp, p.food_code, c.name AS food_name, p.avg_price, c.price_value AS unit_size,
         c.price_unit AS unit, w.avg_wage, w.industry_code, i.name AS industry_name
  FROM p
  JOIN food_categories c ON c.code = p.food_code
  JOIN w ON w.year = p.year
  JOIN industry_branches i ON i.code = w.industry_code
  JOIN g ON g.year = p.year
)
, e AS (SELECT DISTINCT food_name, year, avg_price FROM panel)
SELECT a.food_name, a.year AS year_from, round(a.avg_price * 100) / 100 AS price_from,
       b.year AS year_to, round(b.avg_price * 100) / 100 AS price_to,
       round((b.avg_price - a.avg_price) / NULLIF(a.avg_price, 0) * 100 * 100) / 100 AS change_pct
FROM e a JOIN e b ON a.food_name = b.food_name AND b.year = a.year + 1
ORDER BY (b.avg_price - a.avg_price) / NULLIF(a.avg_price, 0) * 100 ASC NULLS FIRST
