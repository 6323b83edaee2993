WITH judged AS (
    SELECT *,
        CASE WHEN format IS NULL THEN 'missing_format'
            WHEN landing_file IS NULL THEN 'missing_landing_file'
            WHEN enabled AND coalesce(url, '') = '' THEN 'enabled_without_url' END AS problem
    FROM source_registry
)
SELECT source_name, enabled, problem, bool_and(problem IS NULL) OVER () AS registry_is_valid,
    coalesce(feed IN ('activity', 'countries', 'population', 'overrides'), false) AS has_handler,
    coalesce(starts_with(url, 'file://'), false) AS is_local,
    coalesce(publisher, 'unknown') AS publisher, coalesce(min_rows, 0) AS min_rows,
    coalesce(list_count(expected_columns), 0)::INTEGER AS expected_column_count
FROM judged
