-- Longest run of consecutive yearly wage falls per industry.
WITH w AS (
  SELECT industry_branch_code AS industry_code, payroll_year AS year,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_wage
  FROM payroll
  WHERE value_type_code = 5958 AND calculation_code = 100
    AND industry_branch_code IN (SELECT code FROM industry_branches)
  GROUP BY 1, 2
)
, f AS (
  SELECT a.industry_code, a.year AS yf
  FROM w a JOIN w b ON a.industry_code = b.industry_code AND b.year = a.year + 1
  WHERE a.avg_wage IS NOT NULL AND b.avg_wage IS NOT NULL AND b.avg_wage < a.avg_wage
), isl AS (
  SELECT industry_code, yf, yf - row_number() OVER (PARTITION BY industry_code ORDER BY yf) AS grp FROM f
), st AS (
  SELECT industry_code, count(*) AS len, min(yf) AS s, max(yf) + 1 AS e FROM isl GROUP BY industry_code, grp
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry_code ORDER BY len DESC, s) AS rn,
         sum(len) OVER (PARTITION BY industry_code) AS n_falls
  FROM st
)
SELECT r.industry_code, i.name AS industry_name, CAST(r.n_falls AS BIGINT) AS n_falls,
       CAST(r.len AS INTEGER) AS longest_streak, r.s AS streak_start, r.e AS streak_end
FROM ranked r JOIN industry_branches i ON i.code = r.industry_code
WHERE r.rn = 1
