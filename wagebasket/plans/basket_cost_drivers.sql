-- Each food's part in the yearly change of the basket's cost.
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
), years AS (
  SELECT DISTINCT year FROM p JOIN w USING (year) JOIN g USING (year)
), known AS (
  SELECT p.* FROM p JOIN years USING (year) WHERE avg_price > 0
), sizes AS (
  SELECT * FROM (VALUES ('g', 'mass', 1), ('kg', 'mass', 1000), ('ml', 'volume', 1), ('l', 'volume', 1000), ('pc', 'pieces', 1))
    AS s(unit, kind, size)
), items AS (
  SELECT c.code AS food_code, c.name AS food_name, b.quantity * eaten.size / (c.price_value * pack.size) AS packs
  FROM food_basket b
  JOIN food_categories c ON c.code = b.category_code
  JOIN sizes eaten ON eaten.unit = lower(trim(b.unit))
  JOIN sizes pack ON pack.unit = lower(trim(c.price_unit)) AND pack.kind = eaten.kind
  WHERE b.quantity > 0 AND c.price_value > 0
), costs AS (
  SELECT y.year, i.food_code, i.food_name, k.year AS price_year, k.avg_price * i.packs AS cost
  FROM years y CROSS JOIN items i JOIN known k ON k.food_code = i.food_code
  QUALIFY row_number() OVER (PARTITION BY y.year, i.food_code ORDER BY k.year > y.year, abs(k.year - y.year)) = 1
), baskets AS (
  SELECT year, sum(cost) AS basket_cost FROM costs GROUP BY year
)
SELECT a.food_code, a.food_name, a.year AS year_from, b.year AS year_to, a.cost AS cost_from, b.cost AS cost_to,
       a.cost / basket_cost * 100 AS share_pct, (b.cost - a.cost) / basket_cost * 100 AS contribution_pp
FROM costs a JOIN costs b ON b.food_code = a.food_code AND b.year = a.year + 1
JOIN baskets ON baskets.year = a.year
