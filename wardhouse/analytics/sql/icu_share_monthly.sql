SELECT source_location_code, strftime(event_date, '%Y-%m') AS year_month, count(*) AS paired_days,
    avg(icu.reported_value) AS mean_icu_beds, avg(hospital.reported_value) AS mean_hospital_beds,
    100 * mean_icu_beds / nullif(mean_hospital_beds, 0) AS icu_share_pct,
    count(*) FILTER (icu.reported_value > hospital.reported_value) AS impossible_days
FROM activity_readings icu JOIN activity_readings hospital USING (source_location_code, event_date)
WHERE icu.indicator_code = 'daily_intensive_care_occupancy' AND icu.reported_value IS NOT NULL
    AND hospital.indicator_code = 'daily_all_hospital_occupancy' AND hospital.reported_value IS NOT NULL
GROUP BY source_location_code, year_month
