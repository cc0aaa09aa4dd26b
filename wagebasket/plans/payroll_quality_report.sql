-- Quality counts of the raw payroll reports per year.

WITH k AS (
  SELECT payroll_year, count(*) - 1 AS extra FROM payroll
  GROUP BY reporter_id, payroll_year, payroll_quarter, value_type_code, calculation_code, industry_branch_code
), s AS (SELECT payroll_year, sum(extra) AS n_superseded FROM k GROUP BY 1), c AS (
  SELECT payroll_year AS year, count(*) AS n_rows,
         count(*) FILTER (WHERE value IS NULL) AS n_null_value,
         count(*) FILTER (WHERE industry_branch_code IS NULL) AS n_null_industry,
         count(*) FILTER (WHERE industry_branch_code IS NOT NULL
                          AND industry_branch_code NOT IN (SELECT code FROM industry_branches)) AS n_unknown_industry,
         count(*) FILTER (WHERE payroll_quarter IS NULL) AS n_null_quarter,
         count(*) FILTER (WHERE value_type_code NOT IN (SELECT code FROM payroll_codes)
                          OR calculation_code NOT IN (SELECT code FROM payroll_codes)
                          OR unit_code NOT IN (SELECT code FROM payroll_codes)) AS n_unknown_code
  FROM payroll GROUP BY payroll_year
)
SELECT c.*, CAST(coalesce(s.n_superseded, 0) AS BIGINT) AS n_superseded
FROM c LEFT JOIN s ON s.payroll_year = c.year
