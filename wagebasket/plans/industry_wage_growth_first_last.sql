-- Wage growth of each industry from its first to its last year with a wage.
WITH w AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
)
, k AS (
  SELECT industry_code, min(year) AS fy, max(year) AS ly, arg_min(avg_wage, year) AS wf, arg_max(avg_wage, year) AS wl
  FROM w WHERE avg_wage IS NOT NULL GROUP BY industry_code
)
SELECT k.industry_code, i.name AS industry_name, fy AS first_year, ly AS last_year, wf AS wage_first, wl AS wage_last,
       (wl - wf) / NULLIF(wf, 0) * 100 AS growth_pct
FROM k JOIN industry_branches i ON i.code = k.industry_code
