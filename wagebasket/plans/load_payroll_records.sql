-- Valid payroll rows, repeats counted once.

SELECT DISTINCT * FROM payroll
WHERE value IS NOT NULL AND value >= 0
  AND value_type_code IN (SELECT code FROM payroll_codes WHERE kind = 'value_type')
  AND calculation_code IN (SELECT code FROM payroll_codes WHERE kind = 'calculation')
  AND unit_code IN (SELECT code FROM payroll_codes WHERE kind = 'unit')
  AND payroll_year IS NOT NULL
  AND payroll_quarter BETWEEN 1 AND 4
  AND (industry_branch_code IS NULL OR industry_branch_code IN (SELECT code FROM industry_branches))
