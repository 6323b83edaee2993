SELECT * EXCLUDE (peak_value, peak_date), EXISTS (
    SELECT 1 FROM recognised_activity_lines l
    WHERE l.fetched_at >= '2022-01-15' AND l.source_location_code = m.source_location_code
        AND l.base_indicator_code = m.indicator_code AND strftime(l.event_date, '%Y-%m') = m.year_month
) AS was_refreshed
FROM monthly_readings m
