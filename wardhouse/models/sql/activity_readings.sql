-- Count and published rate side by side, before any lookup.
SELECT source_location_code, event_date, base_indicator_code AS indicator_code,
    max(metric_value) FILTER (unit = 'Count') AS reported_value,
    max(metric_value) FILTER (unit = 'Per million') AS reported_per_million,
    bool_or(is_statistical_outlier) AS is_statistical_outlier, max(line_no) AS last_line_no
FROM stage_hospital_activity
WHERE metric_value >= 0
GROUP BY ALL
