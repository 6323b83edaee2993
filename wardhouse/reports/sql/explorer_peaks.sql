SELECT row_number() OVER (ORDER BY peak_per_100k DESC NULLS LAST, source_location_code, location_key) AS position,
    location_key, source_location_code, location_name, region,
    source_location_code IN ('XAV', 'XBR', 'XCL') AS is_selected, peak_per_100k, peak_per_100k_date, peak_value,
    peak_value_date, days_observed, first_observed_date, last_observed_date
FROM mart_peak_pressure
WHERE indicator_code = 'daily_all_hospital_occupancy' AND (peak_per_100k IS NOT NULL OR is_selected)
