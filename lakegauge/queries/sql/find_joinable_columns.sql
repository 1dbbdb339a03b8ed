WITH probe AS (
    SELECT DISTINCT employee_code AS value FROM employees
    WHERE employee_code NOT IN (FROM null_tokens)
)
SELECT schema_name, table_name, column_name, present_rows,
       sum(row_count)::BIGINT AS matched_rows, count(*) AS shared_values,
       sum(row_count) / present_rows AS row_share,
       count(*) / (SELECT count(*) FROM probe) AS probe_coverage
FROM value_counts
JOIN probe USING (value)
JOIN column_totals USING (schema_name, table_name, column_name)
GROUP BY schema_name, table_name, column_name, present_rows
