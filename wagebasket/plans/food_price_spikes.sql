-- Consecutive panel years whose mean price grew by more than 10 percent.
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
, mw AS (
  SELECT year, avg(avg_wage) AS mw FROM (SELECT DISTINCT year, industry_code, avg_wage FROM panel) GROUP BY year
), mp AS (
  SELECT year, avg(avg_price) AS mp FROM (SELECT DISTINCT year, food_code, avg_price FROM panel) GROUP BY year
), gd AS (
  SELECT year, max(gdp) AS gdp FROM panel GROUP BY year
), s AS (
  SELECT year, CAST(round(mw) AS DOUBLE) AS avg_wage, round(mp * 100) / 100 AS avg_price, gdp
  FROM mw JOIN mp USING (year) JOIN gd USING (year)
)
SELECT a.year AS year_from, a.avg_price AS price_from, a.avg_wage AS wage_from,
       b.year AS year_to, b.avg_price AS price_to, b.avg_wage AS wage_to,
       round((b.avg_price - a.avg_price) / NULLIF(a.avg_price, 0) * 100 * 100) / 100 AS price_change_pct,
       round((b.avg_wage - a.avg_wage) / NULLIF(a.avg_wage, 0) * 100 * 100) / 100 AS wage_change_pct
FROM s a JOIN s b ON b.year = a.year + 1
WHERE (b.avg_price - a.avg_price) / NULLIF(a.avg_price, 0) * 100 > 10.0
