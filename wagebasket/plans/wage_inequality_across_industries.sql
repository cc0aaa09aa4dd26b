-- Spread of annual wages across industries per year.
WITH w AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
)
SELECT year, count(*) AS n_industries, min(avg_wage) AS min_wage, max(avg_wage) AS max_wage,
       CASE WHEN min(avg_wage) > 0 THEN max(avg_wage) / min(avg_wage) END AS max_min_ratio,
       avg(avg_wage) AS mean_wage, stddev_pop(avg_wage) / NULLIF(avg(avg_wage), 0) AS cv
FROM w WHERE avg_wage IS NOT NULL GROUP BY year
