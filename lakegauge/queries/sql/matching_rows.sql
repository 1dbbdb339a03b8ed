SELECT * FROM timecards
WHERE employee_code IN (SELECT employee_code FROM employees)
    AND employee_code NOT IN (FROM null_tokens)
