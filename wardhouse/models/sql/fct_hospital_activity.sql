SELECT date_key, coalesce(k.location_key, -1) AS location_key, indicator_key, r.source_location_code, indicator_code,
    event_date, reported_value, reported_per_million, reported_per_million / 10 AS reported_per_100k, population,
    reported_value / (nullif(population, 0) / 1e6) AS derived_per_million,
    reported_value / (nullif(population, 0) / 1e5) AS derived_per_100k,
    100 * (derived_per_million - reported_per_million) / nullif(reported_per_million, 0) AS rate_variance_pct,
    is_statistical_outlier, population IS NULL AS is_population_unknown
FROM activity_readings r
JOIN dim_date d ON full_date = event_date
JOIN dim_indicator USING (indicator_code)
LEFT JOIN place_keys k USING (source_location_code)
LEFT JOIN fct_population_annual p ON p.location_key = k.location_key AND p.calendar_year = d.calendar_year
