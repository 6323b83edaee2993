-- Monthly figures and peaks from all lines.
SELECT source_location_code, indicator_code, strftime(event_date, '%Y-%m') AS year_month, count(*) AS days_observed,
    if(indicator_code LIKE '%admissions', sum(reported_value), avg(reported_value)) AS monthly_value,
    if(indicator_code LIKE '%admissions', sum(reported_per_million), avg(reported_per_million)) / 10
        AS monthly_per_100k,
    max(reported_value) AS peak_value,
    first(event_date ORDER BY reported_value DESC, event_date) FILTER (reported_value IS NOT NULL) AS peak_date
FROM activity_readings
GROUP BY source_location_code, indicator_code, year_month
