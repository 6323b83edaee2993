WITH steps AS (
    SELECT *, lead(event_date) OVER series AS next_report_date, lead(reported_value) OVER series AS value_after
    FROM activity_readings
    WINDOW series AS (PARTITION BY source_location_code, indicator_code ORDER BY event_date)
)
SELECT source_location_code, indicator_code, if(indicator_code LIKE 'daily%', 1, 7) AS cadence_days,
    event_date AS last_report_date, next_report_date, (next_report_date - event_date)::INTEGER AS gap_days,
    (gap_days - 1) // cadence_days AS missed_reports, reported_value AS value_before, value_after
FROM steps
WHERE gap_days > cadence_days
