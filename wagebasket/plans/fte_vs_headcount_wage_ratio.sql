-- Wage per full-time equivalent against wage per head.

WITH wc AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year, calculation_code,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code IN (100, 210)
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2, 3
), h AS (SELECT * FROM wc WHERE calculation_code = 100), f AS (SELECT * FROM wc WHERE calculation_code = 210)
SELECT coalesce(h.industry_code, f.industry_code) AS industry_code, coalesce(h.year, f.year) AS year,
       h.avg_wage AS wage_per_head, f.avg_wage AS wage_per_fte, f.avg_wage / NULLIF(h.avg_wage, 0) AS ratio
FROM h FULL JOIN f ON h.industry_code = f.industry_code AND h.year = f.year
