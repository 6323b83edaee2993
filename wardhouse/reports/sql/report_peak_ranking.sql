SELECT row_number() OVER (ORDER BY peak_per_100k DESC, source_location_code, location_key) AS peak_rank,
    location_name, source_location_code, region, peak_per_100k, peak_per_100k_date, days_observed,
    count(*) OVER () AS ranked_total, source_location_code = 'XAV' AS is_focus
FROM mart_peak_pressure
WHERE indicator_code = 'daily_intensive_care_occupancy' AND peak_per_100k IS NOT NULL
QUALIFY peak_rank <= 14 OR is_focus
