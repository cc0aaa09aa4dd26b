-- Panel rows added, removed or changed between the as-of moments 2012-01-01 and 2020-01-01 (UTC).
WITH nat_a AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE recorded_at <= TIMESTAMPTZ '2012-01-01 00:00:00+00' AND region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), p_a AS (
  SELECT food_code, year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat_a GROUP BY food_code, year
), w_a AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE reported_at <= TIMESTAMPTZ '2012-01-01 00:00:00+00' AND value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
), g_a AS (
  SELECT year, max(gdp) AS gdp FROM economies WHERE lower(country) = 'varnesia' GROUP BY year
),
panel_a AS (
SELECT p.year, g.gdp, p.food_code, c.name AS food_name, p.avg_price, c.price_value AS unit_size,
       c.price_unit AS unit, w.avg_wage, w.industry_code, i.name AS industry_name
FROM p_a p
JOIN food_categories c ON c.code = p.food_code
JOIN w_a w ON w.year = p.year
JOIN industry_branches i ON i.code = w.industry_code
JOIN g_a g ON g.year = p.year
),
nat_b AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE recorded_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), p_b AS (
  SELECT food_code, year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_price
  FROM nat_b GROUP BY food_code, year
), w_b AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE reported_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
), g_b AS (
  SELECT year, max(gdp) AS gdp FROM economies WHERE lower(country) = 'varnesia' GROUP BY year
),
panel_b AS (
SELECT p.year, g.gdp, p.food_code, c.name AS food_name, p.avg_price, c.price_value AS unit_size,
       c.price_unit AS unit, w.avg_wage, w.industry_code, i.name AS industry_name
FROM p_b p
JOIN food_categories c ON c.code = p.food_code
JOIN w_b w ON w.year = p.year
JOIN industry_branches i ON i.code = w.industry_code
JOIN g_b g ON g.year = p.year
)
SELECT coalesce(a.year, b.year) AS year, coalesce(a.food_code, b.food_code) AS food_code,
       coalesce(a.industry_code, b.industry_code) AS industry_code,
       CASE WHEN a.year IS NULL THEN 'added' WHEN b.year IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       a.avg_price AS price_a, b.avg_price AS price_b, a.avg_wage AS wage_a, b.avg_wage AS wage_b
FROM panel_a a FULL JOIN panel_b b
  ON a.year = b.year AND a.food_code = b.food_code AND a.industry_code = b.industry_code
WHERE a.year IS NULL OR b.year IS NULL
   OR a.avg_price IS DISTINCT FROM b.avg_price OR a.avg_wage IS DISTINCT FROM b.avg_wage OR a.gdp IS DISTINCT FROM b.gdp
