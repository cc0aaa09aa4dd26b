-- Which years have prices, wages and a home row, and so enter the panel.

WITH nat AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
), f AS (SELECT year, count(DISTINCT food_code) AS n FROM nat GROUP BY year), i AS (
  SELECT payroll_year AS year, count(DISTINCT industry_branch_code) AS n FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1
), h AS (
  SELECT year, true AS has_home_row, count(gdp) > 0 AS gdp_known FROM economies
  WHERE lower(country) = 'varnesia' GROUP BY year
), y AS (SELECT year FROM f UNION SELECT year FROM i UNION SELECT year FROM h)
SELECT y.year, coalesce(f.n, 0) AS n_foods, coalesce(i.n, 0) AS n_industries,
       coalesce(h.has_home_row, false) AS has_home_row, coalesce(h.gdp_known, false) AS gdp_known,
       coalesce(f.n, 0) > 0 AND coalesce(i.n, 0) > 0 AND coalesce(h.has_home_row, false) AS in_panel
FROM y LEFT JOIN f USING (year) LEFT JOIN i USING (year) LEFT JOIN h USING (year)
