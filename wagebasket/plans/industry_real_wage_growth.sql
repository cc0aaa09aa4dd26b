-- Each industry's wage growth over consecutive panel years, deflated by the mean food price ratio.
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
, fp AS (SELECT DISTINCT year, food_code, avg_price FROM panel WHERE avg_price > 0)
, pr AS (
  SELECT a.year AS year_from, count(*) AS n_foods, avg(b.avg_price / a.avg_price) AS ratio
  FROM fp a JOIN fp b ON a.food_code = b.food_code AND b.year = a.year + 1
  GROUP BY a.year
)
, iw AS (SELECT DISTINCT year, industry_code, avg_wage FROM panel WHERE avg_wage > 0)
SELECT a.industry_code, a.year AS year_from, pr.n_foods,
       (b.avg_wage / a.avg_wage - 1) * 100 AS wage_growth_pct,
       (pr.ratio - 1) * 100 AS price_growth_pct,
       (b.avg_wage / a.avg_wage / pr.ratio - 1) * 100 AS real_wage_growth_pct
FROM iw a JOIN iw b ON a.industry_code = b.industry_code AND b.year = a.year + 1
JOIN pr ON pr.year_from = a.year
