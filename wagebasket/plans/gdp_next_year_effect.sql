-- Correlation of GDP growth with wage and price growth in the same and next year.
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
), gr AS (
  SELECT b.year, (b.gdp - a.gdp) / NULLIF(a.gdp, 0) * 100 AS gg,
         (b.avg_wage - a.avg_wage) / NULLIF(a.avg_wage, 0) * 100 AS wg,
         (b.avg_price - a.avg_price) / NULLIF(a.avg_price, 0) * 100 AS pg
  FROM s a JOIN s b ON b.year = a.year + 1
)
, x AS (SELECT g.gg, g.wg, g.pg, n.wg AS wn, n.pg AS pn FROM gr g LEFT JOIN gr n ON n.year = g.year + 1)
, c AS (
  SELECT 'wage' AS series, 0 AS lag, count(*) FILTER (WHERE gg IS NOT NULL AND wg IS NOT NULL) AS n_pairs,
         corr(wg, gg) AS r, var_pop(CASE WHEN wg IS NOT NULL THEN gg END) AS vx,
         var_pop(CASE WHEN gg IS NOT NULL THEN wg END) AS vy FROM x
  UNION ALL
  SELECT 'wage', 1, count(*) FILTER (WHERE gg IS NOT NULL AND wn IS NOT NULL), corr(wn, gg),
         var_pop(CASE WHEN wn IS NOT NULL THEN gg END), var_pop(CASE WHEN gg IS NOT NULL THEN wn END) FROM x
  UNION ALL
  SELECT 'price', 0, count(*) FILTER (WHERE gg IS NOT NULL AND pg IS NOT NULL), corr(pg, gg),
         var_pop(CASE WHEN pg IS NOT NULL THEN gg END), var_pop(CASE WHEN gg IS NOT NULL THEN pg END) FROM x
  UNION ALL
  SELECT 'price', 1, count(*) FILTER (WHERE gg IS NOT NULL AND pn IS NOT NULL), corr(pn, gg),
         var_pop(CASE WHEN pn IS NOT NULL THEN gg END), var_pop(CASE WHEN gg IS NOT NULL THEN pn END) FROM x
)
SELECT series, lag, n_pairs, CASE WHEN n_pairs < 3 OR vx = 0 OR vy = 0 THEN NULL ELSE r END AS correlation FROM c
