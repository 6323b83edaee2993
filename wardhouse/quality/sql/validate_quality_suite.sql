WITH judged AS (
    SELECT check_no, suite, test_name,
        CASE WHEN test_name IS NULL THEN 'missing_name'
            WHEN test_type IS NULL THEN 'missing_type'
            WHEN row_number() OVER (PARTITION BY suite, test_name ORDER BY check_no) > 1 THEN 'duplicate_name'
            WHEN model IS NULL AND test_type <> 'sql' THEN 'missing_model'
            WHEN severity NOT IN ('error', 'warn') THEN 'bad_severity'
            WHEN test_type NOT IN ('not_null', 'unique', 'unique_combination', 'accepted_values', 'relationships',
                'row_count', 'expression', 'sql') THEN 'unknown_type'
            WHEN test_type IN ('not_null', 'unique', 'accepted_values', 'relationships') AND column_name IS NULL
                OR test_type = 'unique_combination' AND column_names IS NULL
                OR test_type = 'accepted_values' AND accepted_values IS NULL
                OR test_type = 'relationships' AND (to_model IS NULL OR to_column IS NULL)
                OR test_type = 'row_count' AND coalesce(min_rows, max_rows) IS NULL
                OR test_type = 'expression' AND expression IS NULL
                OR test_type = 'sql' AND sql_text IS NULL THEN 'missing_setting' END AS problem
    FROM quality_checks
)
SELECT *, bool_and(problem IS NULL) OVER (PARTITION BY suite) AS suite_is_valid FROM judged
