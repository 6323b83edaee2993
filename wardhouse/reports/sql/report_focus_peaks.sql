SELECT indicator_name, care_setting, days_observed, first_observed_date, last_observed_date, peak_value,
    peak_value_date, peak_per_100k, peak_per_100k_date, mean_per_100k
FROM mart_peak_pressure
WHERE source_location_code = 'XAV'
