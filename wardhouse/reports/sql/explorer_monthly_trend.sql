SELECT unnest(['per_100k', 'absolute']) AS scale, source_location_code, location_name, month_start_date,
    unnest([monthly_per_100k, monthly_value]) AS trend_value, days_observed
FROM mart_monthly_activity
WHERE indicator_code = 'weekly_all_hospital_new_admissions' AND source_location_code IN ('XAV', 'XBR', 'XCL')
