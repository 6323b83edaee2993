SELECT row_number() OVER (ORDER BY reporting_completeness_pct DESC, location_key) AS position, location_key,
    location_name, indicator_name, first_observed_date, last_observed_date, days_reported,
    reporting_completeness_pct, coverage_grade
FROM mart_location_coverage
WHERE indicator_code = 'daily_intensive_care_occupancy'
