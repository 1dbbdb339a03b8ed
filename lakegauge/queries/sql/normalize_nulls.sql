SELECT CASE WHEN NOT list_contains((SELECT list(token) FROM null_tokens), COLUMNS(*))
            THEN COLUMNS(*) END
FROM employees
