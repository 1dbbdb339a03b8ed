SELECT schema_name, first_table, second_table, column1, column2, n1, n2, m, m2, forward_matching,
       reverse_matching, reverse_containment, distinct1, distinct2, shared_values, jaccard
FROM comparisons
WHERE first_table < second_table AND m > 0
