WITH series AS (
    SELECT location_key, indicator_key, min(event_date) AS first_day, max(event_date) AS last_day,
        count(DISTINCT event_date) AS reported, last_day - first_day + 1 AS span,
        count(*) FILTER (is_population_unknown) AS rows_without_population
    FROM fct_hospital_activity
    GROUP BY location_key, indicator_key
)
SELECT location_key, location_name, source_location_code, region, location_type, has_population_data, indicator_key,
    indicator_code, indicator_name, reporting_frequency, first_day AS first_observed_date,
    last_day AS last_observed_date, reported AS days_reported, span AS days_in_span,
    round(10000 * reported / span) / 100 AS reporting_completeness_pct,
    max(last_day) OVER () - last_day AS days_behind_dataset, rows_without_population,
    CASE WHEN 100 * reported >= span * if(reporting_frequency = 'Weekly', 12, 95) THEN 'Complete'
        WHEN 100 * reported >= span * 70 AND reporting_frequency = 'Daily' THEN 'Partial'
        ELSE 'Sparse' END AS coverage_grade
FROM series JOIN dim_location USING (location_key) JOIN dim_indicator USING (indicator_key)
