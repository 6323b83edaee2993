SELECT date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS line_count,
    count(*) FILTER (NOT is_usable) AS unusable_lines,
    count(*) FILTER (is_usable AND NOT is_recognised) AS unknown_label_lines,
    count(*) FILTER (is_usable AND metric_value < 0) AS negative_lines,
    count(*) FILTER (is_usable AND fetched_at::DATE - event_date > 14) AS late_lines,
    count(*) FILTER (is_usable AND location_key IS NULL) AS unmatched_lines
FROM typed_activity_lines
LEFT JOIN parse_indicator_labels USING (source_indicator_label)
LEFT JOIN place_keys USING (source_location_code)
GROUP BY ALL
