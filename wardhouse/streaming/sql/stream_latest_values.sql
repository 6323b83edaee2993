SELECT source_location_code, event_date, source_indicator_label, indicator_code, line_no, metric_value, fetched_at,
    times_sent
FROM scored_figures
