-- Units of each food the national mean wage buys at each region's annual price, per panel year.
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
, reg AS (
  SELECT DISTINCT obs_id, category_code AS food_code,
         CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, upper(trim(region_code)) AS region_code, value
  FROM food_prices
  WHERE region_code IS NOT NULL AND category_code IN (SELECT code FROM food_categories)
), ra AS (
  SELECT r.year, r.food_code, r.region_code, CAST(sum(r.value) AS DOUBLE) / NULLIF(count(r.value), 0) AS avg_price
  FROM reg r JOIN price_regions pr ON pr.region_code = r.region_code
  GROUP BY r.year, r.food_code, r.region_code
), m AS (
  SELECT year, avg(avg_wage) AS mean_wage FROM (SELECT DISTINCT year, industry_code, avg_wage FROM panel) GROUP BY year
)
SELECT ra.year, ra.region_code, ra.food_code, ra.avg_price AS regional_price, m.mean_wage,
       CASE WHEN ra.avg_price > 0 THEN m.mean_wage / ra.avg_price END AS units
FROM ra JOIN m USING (year)
WHERE ra.avg_price IS NOT NULL
