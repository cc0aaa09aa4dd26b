-- Wage index deflated by the food price index, relative to the first panel year.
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
, b AS (SELECT min(year) AS y FROM panel)
, fp AS (SELECT DISTINCT year, food_code, avg_price FROM panel)
, bp AS (SELECT food_code, avg_price AS bp FROM fp WHERE year = (SELECT y FROM b) AND avg_price > 0)
, pi AS (
  SELECT fp.year, avg(fp.avg_price / bp.bp) * 100 AS price_index
  FROM fp JOIN bp USING (food_code) WHERE fp.avg_price IS NOT NULL GROUP BY fp.year
)
, m AS (
  SELECT year, avg(avg_wage) AS mean_wage FROM (SELECT DISTINCT year, industry_code, avg_wage FROM panel) GROUP BY year
)
, mb AS (SELECT mean_wage AS bw FROM m WHERE year = (SELECT y FROM b))
, x AS (
  SELECT m.year, m.mean_wage / NULLIF((SELECT bw FROM mb), 0) * 100 AS wage_index, pi.price_index
  FROM m JOIN pi USING (year) WHERE m.mean_wage IS NOT NULL
)
SELECT year, wage_index, price_index, wage_index / NULLIF(price_index, 0) * 100 AS real_wage_index FROM x
