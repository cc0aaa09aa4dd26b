-- Least-squares yearly trend of each industry's wage and next year's forecast.
WITH w AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
)
, f AS (
  SELECT industry_code, count(*) AS n_years, regr_slope(avg_wage, CAST(year AS DOUBLE)) AS slope,
         regr_intercept(avg_wage, CAST(year AS DOUBLE)) AS intercept,
         CASE WHEN var_pop(avg_wage) = 0 THEN NULL ELSE regr_r2(avg_wage, CAST(year AS DOUBLE)) END AS r_squared,
         max(year) AS last_year
  FROM w WHERE avg_wage IS NOT NULL GROUP BY industry_code
)
SELECT industry_code, n_years, slope, intercept, r_squared, last_year, intercept + slope * (last_year + 1) AS forecast
FROM f WHERE n_years >= 3
