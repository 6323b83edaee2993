-- Each distinct label and its meaning.
WITH labels AS (
    SELECT source_indicator_label, count(*) AS line_count,
        contains(lower(source_indicator_label), 'per million') AS is_rate,
        regexp_replace(replace(lower(source_indicator_label), 'per million', ''), '^[\s\v\x{85}\pZ]+', '') AS words
    FROM typed_activity_lines
    WHERE source_indicator_label IS NOT NULL
    GROUP BY source_indicator_label
), matched AS (
    SELECT *,
        CASE WHEN words LIKE 'daily%' THEN 'Daily' WHEN words LIKE 'weekly%' THEN 'Weekly' END AS frequency,
        CASE WHEN words LIKE '%icu%' THEN 'Intensive care' WHEN words LIKE '%hospital%' THEN 'All hospital' END
            AS setting,
        CASE WHEN words LIKE '%occupancy%' THEN 'Occupancy'
            WHEN words LIKE '%admissions%' THEN 'New admissions' END AS metric,
        replace(lower(frequency || ' ' || setting || ' ' || metric), ' ', '_') AS code,
        code IS NOT NULL AS is_recognised
    FROM labels
)
SELECT source_indicator_label, line_count, is_recognised,
    code || if(is_rate, '_per_million', '') AS indicator_code,
    code AS base_indicator_code,
    if(is_recognised, frequency, NULL) AS reporting_frequency,
    if(is_recognised, setting, NULL) AS care_setting,
    if(is_recognised, metric, NULL) AS metric_type,
    if(is_recognised, if(is_rate, 'Per million', 'Count'), NULL) AS unit,
    if(is_recognised, if(metric = 'Occupancy', 'Stock (point-in-time)', 'Flow (period total)'), NULL)
        AS measure_semantics
FROM matched
