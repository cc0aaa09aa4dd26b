-- Wage growth among employers that report in both years, beside the growth over all reports.
WITH latest AS (
  SELECT * FROM payroll
  QUALIFY row_number() OVER (PARTITION BY reporter_id, payroll_year, payroll_quarter, value_type_code, calculation_code,
                             industry_branch_code ORDER BY reported_at DESC, payroll_id DESC) = 1
), r AS (
  SELECT reporter_id, industry_branch_code AS industry_code, payroll_year AS year, avg(CAST(value AS DOUBLE)) AS wage
  FROM latest
  WHERE value IS NOT NULL AND value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2, 3
), matched AS (
  SELECT a.industry_code, a.year AS year_from, count(*) AS n_reporters, count(*) FILTER (b.wage < a.wage) AS n_falling,
         avg(a.wage) AS wage_from, avg(b.wage) AS wage_to
  FROM r a JOIN r b ON b.reporter_id = a.reporter_id AND b.industry_code = a.industry_code AND b.year = a.year + 1
  GROUP BY 1, 2
), w AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
)
SELECT m.industry_code, i.name AS industry_name, m.year_from, m.year_from + 1 AS year_to, n_reporters, n_falling,
       wage_from, wage_to, (wage_to - wage_from) / NULLIF(wage_from, 0) * 100 AS matched_change_pct,
       (b.avg_wage - a.avg_wage) / NULLIF(a.avg_wage, 0) * 100 AS all_change_pct
FROM matched m JOIN industry_branches i ON i.code = m.industry_code
JOIN w a ON a.industry_code = m.industry_code AND a.year = m.year_from
JOIN w b ON b.industry_code = m.industry_code AND b.year = m.year_from + 1
