WITH months AS (
    SELECT year_month, month_start_date, calendar_year, location_key, indicator_key, count(*) AS days_observed,
        avg(reported_value) AS avg_value, max(reported_value) AS max_value, sum(reported_value) AS summed_value,
        avg(reported_per_100k) AS avg_per_100k, max(reported_per_100k) AS max_per_100k,
        sum(reported_per_100k) AS summed_rate, avg(derived_per_100k) AS avg_derived_per_100k,
        count(*) FILTER (is_statistical_outlier) AS outlier_days
    FROM fct_hospital_activity JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT year_month, month_start_date, calendar_year, location_key, location_name, source_location_code, region,
    sub_region, location_type, indicator_key, indicator_code, indicator_name, care_setting, metric_type,
    measure_semantics, is_additive_over_time, days_observed, avg_value, max_value,
    if(is_additive_over_time, summed_value, NULL) AS total_value, avg_per_100k, max_per_100k,
    if(is_additive_over_time, summed_rate, NULL) AS total_per_100k, avg_derived_per_100k,
    coalesce(total_value, avg_value) AS monthly_value, coalesce(total_per_100k, avg_per_100k) AS monthly_per_100k,
    outlier_days
FROM months JOIN dim_location USING (location_key) JOIN dim_indicator USING (indicator_key)
