SELECT row_number() OVER (ORDER BY base_indicator_code)::INTEGER AS indicator_key, base_indicator_code
    AS indicator_code,
    concat_ws(' ', reporting_frequency, care_setting, metric_type) AS indicator_name,
    care_setting, metric_type, reporting_frequency, measure_semantics,
    metric_type = 'New admissions' AS is_additive_over_time,
    if(is_additive_over_time, 'sum', 'avg') AS default_time_aggregation,
    max(source_indicator_label) FILTER (unit = 'Count') AS source_count_label,
    max(source_indicator_label) FILTER (unit = 'Per million') AS source_rate_label
FROM stage_hospital_activity
WHERE metric_value >= 0
GROUP BY base_indicator_code, care_setting, metric_type, reporting_frequency, measure_semantics
UNION ALL BY NAME
SELECT -1 AS indicator_key, 'unknown' AS indicator_code, 'Unknown' AS indicator_name, 'Unknown' AS care_setting,
    'Unknown' AS metric_type, 'Unknown' AS reporting_frequency, 'Unknown' AS measure_semantics,
    false AS is_additive_over_time, 'avg' AS default_time_aggregation
