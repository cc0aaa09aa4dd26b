-- Every year-over-year wage change per industry.
WITH w AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
)
SELECT a.industry_code, i.name AS industry_name, a.year AS year_from, a.avg_wage AS wage_from, b.avg_wage AS wage_to,
       (b.avg_wage - a.avg_wage) / NULLIF(a.avg_wage, 0) * 100 AS change_pct,
       CASE WHEN b.avg_wage > a.avg_wage THEN 'rise' WHEN b.avg_wage < a.avg_wage THEN 'fall' ELSE 'flat' END AS direction
FROM w a JOIN w b ON a.industry_code = b.industry_code AND b.year = a.year + 1
JOIN industry_branches i ON i.code = a.industry_code
WHERE a.avg_wage IS NOT NULL AND b.avg_wage IS NOT NULL
