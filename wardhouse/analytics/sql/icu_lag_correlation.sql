WITH counts AS (
    SELECT * FROM activity_readings WHERE reported_value IS NOT NULL AND NOT is_statistical_outlier
), hospital AS (
    SELECT source_location_code, event_date AS earlier, reported_value AS x, unnest(range(15))::INTEGER AS lag_days
    FROM counts WHERE indicator_code = 'daily_all_hospital_occupancy'
), icu AS (
    SELECT source_location_code AS code, event_date AS later, reported_value AS y
    FROM counts WHERE indicator_code = 'daily_intensive_care_occupancy'
)
SELECT source_location_code, lag_days, count(*) AS pairs, corr(y, x) AS correlation, regr_slope(y, x) AS slope
FROM hospital JOIN icu ON code = source_location_code AND later = earlier + lag_days
GROUP BY ALL
HAVING count(*) >= 30 AND min(x) < max(x) AND min(y) < max(y)
