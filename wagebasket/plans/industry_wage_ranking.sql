-- Industries ranked by annual wage within each year.
WITH w AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
)
SELECT w.year, w.industry_code, i.name AS industry_name, w.avg_wage,
       CAST(rank() OVER (PARTITION BY w.year ORDER BY w.avg_wage DESC) AS INTEGER) AS wage_rank,
       count(*) OVER (PARTITION BY w.year) AS n_industries
FROM w JOIN industry_branches i ON i.code = w.industry_code
WHERE w.avg_wage IS NOT NULL
