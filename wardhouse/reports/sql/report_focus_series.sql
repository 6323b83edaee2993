SELECT indicator_code, row_number() OVER (PARTITION BY indicator_code ORDER BY year_month)::INTEGER AS position,
    year_month, monthly_per_100k, max_per_100k, monthly_value, days_observed,
    coalesce(monthly_per_100k, 0) AS plotted_value
FROM mart_monthly_activity
WHERE source_location_code = 'XAV' AND indicator_code LIKE 'daily%occupancy'
