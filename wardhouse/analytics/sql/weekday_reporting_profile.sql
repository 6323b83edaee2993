WITH series AS (
    SELECT source_location_code, indicator_code, min(event_date) AS first_day, max(event_date) AS last_day
    FROM activity_readings WHERE indicator_code LIKE 'daily%' GROUP BY ALL
), days AS (
    SELECT *, unnest(generate_series(first_day, last_day + 6, INTERVAL 1 DAY))::DATE AS event_date FROM series
)
SELECT source_location_code, indicator_code, isodow(event_date)::INTEGER AS iso_day_of_week,
    iso_day_of_week >= 6 AS is_weekend, count(*) FILTER (event_date <= last_day) AS days_expected,
    count(last_line_no) AS days_reported, 100 * days_reported / nullif(days_expected, 0) AS completeness_pct,
    avg(reported_value) AS mean_value
FROM days LEFT JOIN activity_readings USING (source_location_code, indicator_code, event_date)
GROUP BY source_location_code, indicator_code, iso_day_of_week
