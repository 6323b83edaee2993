WITH rates AS (
    SELECT location_key, source_location_code AS code, event_date, reported_per_100k AS rate
    FROM fct_hospital_activity
    WHERE indicator_code = 'daily_all_hospital_occupancy' AND rate IS NOT NULL AND location_key <> -1
), distances AS (
    SELECT other.location_key, count(*) AS common_days, avg(abs(other.rate - focus.rate)) AS mean_abs_gap,
        avg(other.rate) AS mean_per_100k, avg(focus.rate) AS focus_mean_per_100k
    FROM rates other JOIN rates focus USING (event_date)
    WHERE focus.code = 'XAV' AND other.code <> 'XAV'
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT row_number() OVER (ORDER BY mean_abs_gap, location_key)::INTEGER AS position, location_key,
    source_location_code, location_name, distances.* EXCLUDE location_key
FROM distances JOIN dim_location USING (location_key)
QUALIFY position <= 10
