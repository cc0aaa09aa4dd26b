-- Mean wage per industry and quarter, every report version counted.

SELECT p.industry_branch_code AS industry_code, i.name AS industry_name, p.payroll_year AS year,
       p.payroll_quarter AS quarter, CAST(sum(p.value) AS DOUBLE) / NULLIF(count(p.value), 0) AS avg_wage,
       count(*) AS n_reports
FROM payroll p JOIN industry_branches i ON i.code = p.industry_branch_code
WHERE p.value_type_code = 5958 AND p.calculation_code = 100 AND p.payroll_quarter IS NOT NULL
GROUP BY ALL
