WITH series AS (
    SELECT location_key, indicator_key, count(*) AS days_observed,
        min(event_date) AS first_observed_date, max(event_date) AS last_observed_date,
        avg(reported_value) AS mean_value, avg(reported_per_100k) AS mean_per_100k,
        max(reported_value) AS peak_value,
        first(event_date ORDER BY reported_value DESC NULLS LAST, event_date) AS peak_value_date,
        max(reported_per_100k) AS peak_per_100k,
        first(event_date ORDER BY reported_per_100k DESC NULLS LAST, event_date) AS peak_per_100k_date,
        first(derived_per_100k ORDER BY reported_per_100k DESC NULLS LAST, event_date) AS peak_derived_per_100k
    FROM fct_hospital_activity
    GROUP BY ALL
)
SELECT location_key, location_name, source_location_code, iso_alpha_3, region, sub_region, location_type,
    indicator_key, indicator_code, indicator_name, care_setting, metric_type, measure_semantics,
    series.* EXCLUDE (location_key, indicator_key)
FROM series JOIN dim_location USING (location_key) JOIN dim_indicator USING (indicator_key)
