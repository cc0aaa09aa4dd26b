-- Economy-wide wage against the mean over industries per year.
WITH w AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
)
, e AS (
  SELECT payroll_year AS year, CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS economy_wide
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100 AND industry_branch_code IS NULL
  GROUP BY 1
), m AS (SELECT year, avg(avg_wage) AS industry_mean FROM w GROUP BY year)
SELECT coalesce(e.year, m.year) AS year, e.economy_wide, m.industry_mean,
       (e.economy_wide - m.industry_mean) / NULLIF(m.industry_mean, 0) * 100 AS gap_pct
FROM e FULL JOIN m ON e.year = m.year
