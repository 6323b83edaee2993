WITH facts AS (
    SELECT *, 1.5 * median(reported_value) OVER (PARTITION BY source_location_code, indicator_code) AS threshold,
        lag(reported_value) OVER series AS earlier_value, lag(event_date) OVER series AS earlier_date
    FROM activity_readings
    WHERE reported_value IS NOT NULL
    WINDOW series AS (PARTITION BY source_location_code, indicator_code ORDER BY event_date)
), high AS (
    SELECT *, max(if(earlier_value > threshold AND event_date - earlier_date <= 7, NULL, event_date))
        OVER (PARTITION BY source_location_code, indicator_code ORDER BY event_date) AS start_date
    FROM facts
    WHERE reported_value > threshold
)
SELECT source_location_code, indicator_code, start_date, max(event_date) AS end_date, count(*) AS reports, threshold,
    max(reported_value) AS peak_value, first(event_date ORDER BY reported_value DESC, event_date) AS peak_date,
    avg(reported_value) AS mean_value
FROM high
GROUP BY ALL
HAVING count(*) >= 3
