WITH figures AS (
    SELECT source_location_code, count(*) AS sent, min(fetched_at)::DATE - event_date AS delay,
        arg_min(metric_value, line_no) <> arg_max(metric_value, line_no) AS corrected
    FROM typed_activity_lines
    WHERE is_usable
    GROUP BY source_location_code, event_date, source_indicator_label
)
SELECT source_location_code, count(*) AS figures, sum(sent)::BIGINT AS line_count, median(delay) AS median_delay_days,
    max(delay)::INTEGER AS max_delay_days, count(*) FILTER (delay > 14) AS late_figures,
    count(*) FILTER (corrected) AS corrected_figures
FROM figures
GROUP BY ALL
