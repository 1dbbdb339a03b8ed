WITH forms AS (
    SELECT *, regexp_replace(
        translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '^0*([0-9]+)$', '\1'
    ) AS form
    FROM value_counts
), form_counts AS (
    SELECT schema_name, table_name, column_name, form, sum(row_count) AS n FROM forms GROUP BY ALL
), normalized AS (
    SELECT schema_name, a.table_name AS first_table, b.table_name AS second_table,
           a.column_name AS column1, b.column_name AS column2,
           sum(a.n)::BIGINT AS m_normalized, sum(b.n)::BIGINT AS m2_normalized
    FROM form_counts a JOIN form_counts b USING (schema_name, form)
    WHERE a.table_name < b.table_name
    GROUP BY ALL
)
SELECT schema_name, first_table, second_table, column1, column2,
       n1, m AS m_exact, m_normalized, n2, m2 AS m2_exact, m2_normalized
FROM comparisons JOIN normalized USING (schema_name, first_table, second_table, column1, column2)
WHERE m_normalized > m OR m2_normalized > m2
