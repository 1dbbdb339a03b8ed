-- Relations that the other files build on. A "source" is whatever is profiled as a whole: one
-- landed file, or one landed table, which has no file_id.
null_tokens AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
header_entries AS (
    SELECT *, coalesce(nullif(raw_name, ''), 'Unnamed: ' || column_no) AS filled_name
    FROM (
        SELECT * EXCLUDE (header_names), unnest(header_names) AS raw_name,
               unnest(range(len(header_names)))::INT AS column_no
        FROM landed_files
    )
),
file_columns AS (
    SELECT file_id, schema_name, table_name, file_name, landed_at, column_no, raw_name,
           if(repeat_no = 0, filled_name, list_filter(
               list_transform(range(1, len(taken) + 1), lambda n: filled_name || '.' || n),
               lambda name: NOT list_contains(taken, name)
           )[repeat_no]) AS column_name
    FROM (
        SELECT *, list(filled_name) OVER (PARTITION BY file_id) AS taken,
               rank() OVER (PARTITION BY file_id, filled_name ORDER BY column_no) - 1 AS repeat_no
        FROM header_entries
    )
),
table_columns AS (
    SELECT schema_name, table_name, column_name, count(*) AS file_count,
           (row_number() OVER (
               PARTITION BY schema_name, table_name ORDER BY min((file_name, column_no))
           ) - 1)::INT AS column_no
    FROM file_columns
    GROUP BY schema_name, table_name, column_name
),
file_cells AS (
    SELECT file_id, row_no, schema_name, table_name, file_name, column_no, column_name,
           CASE WHEN field_values[column_no + 1] NOT IN (FROM null_tokens)
                THEN field_values[column_no + 1] END AS value
    FROM file_columns JOIN landed_rows USING (file_id)
),
table_cells AS (
    SELECT file_id, row_no, schema_name, table_name, column_no, column_name, value
    FROM landed_rows
    JOIN landed_files USING (file_id)
    JOIN table_columns USING (schema_name, table_name)
    LEFT JOIN (SELECT file_id, row_no, column_name, value FROM file_cells)
        USING (file_id, row_no, column_name)
),
value_counts AS (
    SELECT schema_name, table_name, column_name, value, count(*) AS row_count
    FROM file_cells WHERE value IS NOT NULL GROUP BY ALL
),
column_totals AS (
    SELECT schema_name, table_name, column_name, count(row_no) AS record_count,
           count(value) AS present_rows, count(DISTINCT value) AS distinct_values
    FROM table_columns LEFT JOIN table_cells USING (schema_name, table_name, column_name)
    GROUP BY ALL
),
shared_values AS (
    SELECT schema_name, a.table_name AS first_table, b.table_name AS second_table,
           a.column_name AS column1, b.column_name AS column2,
           sum(a.row_count)::BIGINT AS m, sum(b.row_count)::BIGINT AS m2, count(*) AS shared
    FROM value_counts a JOIN value_counts b USING (schema_name, value)
    GROUP BY ALL
),
comparisons AS (
    SELECT * EXCLUDE (m, m2, shared), coalesce(m, 0) AS m, coalesce(m2, 0) AS m2,
           coalesce(shared, 0) AS shared_values,
           coalesce(m / n1 * 100, 0) AS forward_matching,
           coalesce(m / n2 * 100, 0) AS reverse_matching,
           coalesce(m2 / n2 * 100, 0) AS reverse_containment,
           shared / (distinct1 + distinct2 - shared) AS jaccard
    FROM (
        SELECT schema_name, a.table_name AS first_table, b.table_name AS second_table,
               a.column_name AS column1, b.column_name AS column2,
               a.present_rows AS n1, b.present_rows AS n2,
               a.distinct_values AS distinct1, b.distinct_values AS distinct2,
               n2 > 0 AND distinct2 = n2 AND b.record_count <= n2 + 1 AS second_is_key
        FROM column_totals a JOIN column_totals b USING (schema_name)
        WHERE a.table_name <> b.table_name
    )
    LEFT JOIN shared_values USING (schema_name, first_table, second_table, column1, column2)
),
foreign_keys AS (
    SELECT schema_name, first_table AS child_table, column1 AS child_column,
           second_table AS parent_table, column2 AS parent_column, n1 AS child_rows,
           distinct1 AS child_values, distinct2 AS parent_values, distinct1 / distinct2 AS coverage
    FROM comparisons
    WHERE second_is_key AND m = n1 AND 10 * distinct1 >= 9 * distinct2
),
record_links AS (
    SELECT child.file_id, child.row_no, parent.file_id AS parent_file, parent.row_no AS parent_row
    FROM foreign_keys link
    JOIN file_cells child ON child.schema_name = link.schema_name
        AND child.table_name = child_table AND child.column_name = child_column
    JOIN file_cells parent ON parent.schema_name = link.schema_name AND parent.value = child.value
        AND parent.table_name = parent_table AND parent.column_name = parent_column
),
former_employee_records AS (
    WITH RECURSIVE steps AS MATERIALIZED (FROM record_links),
    reached (employee_code, file_id, row_no, hops) USING KEY (employee_code, file_id, row_no) AS (
        SELECT DISTINCT value, file_id, row_no, 0 FROM file_cells
        WHERE value IN (
            SELECT employee_code FROM employees WHERE termination_date NOT IN (FROM null_tokens)
        )
        UNION
        SELECT DISTINCT newest.employee_code, steps.file_id, steps.row_no, newest.hops + 1
        FROM reached newest
        JOIN steps ON parent_file = newest.file_id AND parent_row = newest.row_no
        ANTI JOIN recurring.reached known ON known.employee_code = newest.employee_code
            AND known.file_id = steps.file_id AND known.row_no = steps.row_no
    )
    FROM reached
),
meanings AS (
    SELECT value,
           regexp_full_match(bare, '[+-]?[0-9]+') AS is_integer,
           CASE WHEN is_integer THEN try_cast(bare AS HUGEINT) END AS whole,
           coalesce(whole BETWEEN -2147483648 AND 2147483647, false) AS is_int32,
           try_cast(whole AS BIGINT) IS NOT NULL AS is_int64,
           try_cast(whole AS UBIGINT) IS NOT NULL AS is_uint64,
           regexp_full_match(
               bare, '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)'
           ) AS is_number,
           CASE WHEN is_number THEN try_cast(bare AS DOUBLE) + 0 END AS number,
           lower(value) IN ('true', 'false') AS is_truth,
           regexp_full_match(value, '\p{L}+') AS is_letters,
           CASE WHEN regexp_full_match(value, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'TIME'
                WHEN value LIKE '0000%' OR try_cast(value[:10] AS DATE) IS NULL THEN NULL
                WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') THEN 'DATE'
                WHEN regexp_full_match(
                    value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                ) THEN 'DATE_TIME' END AS date_form
    FROM (
        SELECT DISTINCT value, regexp_replace(value, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare
        FROM value_counts
    )
),
source_cells AS (
    SELECT file_id, schema_name, table_name, column_no, column_name, row_no, value
    FROM file_columns
    LEFT JOIN file_cells USING (file_id, schema_name, table_name, column_no, column_name)
    UNION ALL
    SELECT NULL, schema_name, table_name, column_no, column_name, row_no, value
    FROM table_columns LEFT JOIN table_cells USING (schema_name, table_name, column_no, column_name)
),
profiles AS (
    SELECT file_id, schema_name, table_name, column_no, column_name,
           count(row_no) AS record_count,
           count(row_no) - count(value) AS null_row_count,
           CASE WHEN record_count = 0 THEN 'VARCHAR'
                WHEN count(value) = 0 THEN 'float64'
                WHEN null_row_count = 0 AND bool_and(is_int64) THEN 'int64'
                WHEN null_row_count = 0 AND bool_and(is_uint64) THEN 'uint64'
                WHEN bool_and(is_integer) AND NOT bool_and(is_int64) THEN 'VARCHAR'
                WHEN bool_and(is_number) THEN 'float64'
                WHEN bool_and(is_truth) THEN if(null_row_count = 0, 'bool', 'BOOLEAN')
                ELSE 'VARCHAR' END AS data_type,
           CASE WHEN data_type IN ('int64', 'uint64') THEN count(DISTINCT whole)
                WHEN data_type = 'float64' THEN count(DISTINCT number)
                WHEN data_type = 'VARCHAR' THEN count(DISTINCT value)
                ELSE count(DISTINCT lower(value))
           END + (null_row_count > 0)::INT AS distinct_row_count,
           record_count = 0 OR (null_row_count = 0 AND data_type <> 'VARCHAR') AS all_numeric,
           count(value) = 0 OR (data_type = 'VARCHAR' AND bool_and(is_letters)) AS all_alphabet,
           distinct_row_count = record_count AS primary_key,
           count(date_form) = count(value) AND count(DISTINCT date_form) = 1 AS is_date_column,
           CASE WHEN is_date_column THEN min(date_form) END AS date_kind,
           data_type = 'VARCHAR' AND count(DISTINCT length(value)) = 1 AS is_length_uniform,
           coalesce(max(length(value)), 0)::INT AS type_length
    FROM source_cells LEFT JOIN meanings USING (value)
    GROUP BY file_id, schema_name, table_name, column_no, column_name
),
file_profiles AS (FROM profiles WHERE file_id IS NOT NULL),
table_profiles AS (FROM profiles WHERE file_id IS NULL),
checked_cells AS (
    SELECT line_no, file_id, row_no, schema_name, table_name, column_no, column_name, value,
           CASE WHEN regexp_full_match(data_type, '(?i)INT') THEN NOT is_int32
                WHEN regexp_full_match(data_type, '(?i)BIGINT') THEN NOT is_int64
                WHEN regexp_full_match(data_type, '(?i)DECIMAL|DOUBLE') THEN NOT is_number
                WHEN regexp_full_match(data_type, '(?i)BOOLEAN') THEN NOT is_truth
           END IS TRUE AS bad_type,
           try_cast(regexp_extract(type_length, '^ *([+-]?[0-9]+) *$', 1) AS INT)
               BETWEEN 1 AND length(value) - 1 IS TRUE AS bad_length
    FROM manifest_lines
    JOIN file_cells USING (schema_name, table_name, column_name)
    JOIN meanings USING (value)
)
