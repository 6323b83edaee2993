WITH judged AS (
    SELECT *,
        max(line_no) FILTER (is_usable) OVER (PARTITION BY source_location_code, event_date, source_indicator_label)
            AS winner,
        CASE WHEN source_location_code IS NULL THEN 'missing_code'
            WHEN event_date IS NULL THEN 'bad_date'
            WHEN source_indicator_label IS NULL THEN 'missing_label'
            WHEN metric_value IS NULL THEN 'bad_value'
            WHEN winner > line_no THEN 'superseded'
            WHEN NOT is_recognised THEN 'unknown_label'
            WHEN metric_value < 0 THEN 'negative_value' END AS reason
    FROM typed_activity_lines LEFT JOIN parse_indicator_labels USING (source_indicator_label)
)
SELECT line_no, reason, if(reason = 'superseded', winner, NULL) AS superseded_by, iso_code, date, indicator, value
FROM judged
WHERE reason IS NOT NULL
