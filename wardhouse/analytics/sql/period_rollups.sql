WITH facts AS (
    SELECT *, calendar_year - (calendar_month < 7)::INTEGER AS fy
    FROM fct_hospital_activity JOIN dim_date USING (date_key) JOIN dim_indicator USING (indicator_key, indicator_code)
), placed AS (
    SELECT 'week' AS period_type, iso_week_label AS period_label, week_start_date AS period_start, * FROM facts
    UNION ALL SELECT 'quarter', quarter_label, date_trunc('quarter', event_date)::DATE, * FROM facts
    UNION ALL SELECT 'financial_year', format('{}-{:02d}', fy, (fy + 1) % 100), make_date(fy, 7, 1), * FROM facts
)
SELECT period_type, period_label, period_start, location_key, indicator_code, count(*) AS days_observed,
    if(bool_or(is_additive_over_time), sum(reported_value), avg(reported_value)) AS period_value,
    if(bool_or(is_additive_over_time), sum(reported_per_100k), avg(reported_per_100k)) AS period_per_100k,
    max(reported_value) AS max_value
FROM placed
GROUP BY ALL
