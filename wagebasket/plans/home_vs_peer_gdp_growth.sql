-- Home GDP growth against the median growth of the other peer countries.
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
, pe AS (
  SELECT year, country, gdp, gini, population FROM economies
  WHERE year IN (SELECT DISTINCT year FROM panel)
    AND lower(country) IN (SELECT lower(country) FROM countries WHERE lower(continent) = 'europe')
), g2 AS (
  SELECT country, year, max(gdp) AS gdp FROM (SELECT DISTINCT * FROM pe) GROUP BY country, year HAVING max(gdp) IS NOT NULL
), growth AS (
  SELECT a.country, a.year AS year_from, b.year AS year_to, a.gdp AS gdp_from, b.gdp AS gdp_to,
         (b.gdp - a.gdp) / NULLIF(a.gdp, 0) * 100 AS growth_pct
  FROM g2 a JOIN g2 b ON a.country = b.country AND b.year = a.year + 1
)
, yrs AS (SELECT DISTINCT year_to AS year FROM growth)
, h AS (SELECT year_to AS year, max(growth_pct) AS home FROM growth WHERE lower(country) = 'varnesia' GROUP BY 1)
, o AS (
  SELECT year_to AS year, median(growth_pct) AS med, count(growth_pct) AS n
  FROM growth WHERE lower(country) <> 'varnesia' GROUP BY 1
)
SELECT yrs.year, h.home AS home_growth_pct, o.med AS peer_median_pct, coalesce(o.n, 0) AS n_peers,
       h.home - o.med AS gap_pp
FROM yrs LEFT JOIN h USING (year) LEFT JOIN o USING (year)
