SELECT line_no, source_location_code, source_indicator_label, event_date, metric_value, series_rows, series_median,
    series_mad, modified_z, lag(metric_value) OVER series AS previous_value, lead(metric_value) OVER series
        AS next_value
FROM scored_figures
WINDOW series AS (PARTITION BY source_location_code, source_indicator_label ORDER BY event_date)
QUALIFY modified_z > 10
