WITH reports AS (
    SELECT source_location_code, indicator_code, event_date AS full_date, event_date, reported_value
    FROM activity_readings
    WHERE reported_value IS NOT NULL AND indicator_code LIKE 'daily%occupancy'
), days AS (
    SELECT source_location_code, indicator_code,
        unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM reports
    GROUP BY source_location_code, indicator_code
), filled AS (
    SELECT days.*, (days.full_date - event_date)::INTEGER AS days_since_report,
        if(days_since_report <= 6, reported_value, NULL) AS filled_value
    FROM days ASOF JOIN reports USING (source_location_code, indicator_code, full_date)
), smoothed AS (
    SELECT *, avg(filled_value) OVER (PARTITION BY source_location_code, indicator_code ORDER BY full_date ROWS 6 PRECEDING
       )
        AS mean_7d
    FROM filled
)
SELECT *, mean_7d / nullif(lag(mean_7d, 7) OVER (PARTITION BY source_location_code, indicator_code ORDER BY full_date), 0
   )
    AS week_change_ratio
FROM smoothed
