-- Reporters, reports and corrected reports of the wage series per industry and year.
WITH r AS (
  SELECT industry_branch_code AS industry_code, payroll_year, reporter_id, payroll_quarter, count(*) AS versions
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY ALL
)
SELECT industry_code, payroll_year AS year, count(DISTINCT reporter_id) AS n_reporters, count(*) AS n_reports,
       count(*) FILTER (WHERE versions > 1) AS n_corrected, CAST(sum(versions) AS BIGINT) AS n_rows
FROM r GROUP BY industry_code, payroll_year
