SELECT schema_name, table_name, column_name, column_no,
       CASE WHEN bool_and(is_int32) THEN 'INT'
            WHEN bool_and(is_int64) THEN 'BIGINT'
            WHEN bool_and(is_integer) THEN 'VARCHAR'
            WHEN bool_and(is_number) THEN 'DOUBLE'
            WHEN bool_and(is_truth) THEN 'BOOLEAN'
            WHEN count(date_form) = count(value) AND count(DISTINCT date_form) = 1
                THEN min(date_form)
            ELSE 'VARCHAR' END AS data_type,
       coalesce(max(length(value)), 0)::INT AS type_length
FROM table_columns
LEFT JOIN value_counts USING (schema_name, table_name, column_name)
LEFT JOIN meanings USING (value)
GROUP BY ALL
