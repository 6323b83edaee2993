WITH days AS (
    SELECT unnest(generate_series(
        make_date(min(year(event_date)), 1, 1), make_date(max(year(event_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM stage_hospital_activity WHERE metric_value >= 0
    UNION ALL SELECT NULL
)
SELECT coalesce(strftime(d, '%Y%m%d')::INTEGER, -1) AS date_key, d AS full_date,
    year(d)::INTEGER AS calendar_year, quarter(d)::INTEGER AS calendar_quarter,
    coalesce(format('{}-Q{}', year(d), quarter(d)), 'Unknown') AS quarter_label,
    month(d)::INTEGER AS calendar_month, coalesce(strftime(d, '%B'), 'Unknown') AS month_name,
    coalesce(strftime(d, '%Y-%m'), 'Unknown') AS year_month, make_date(year(d), month(d), 1) AS month_start_date,
    strftime(d, '%G')::INTEGER AS iso_year, strftime(d, '%V')::INTEGER AS iso_week,
    coalesce(strftime(d, '%G-W%V'), 'Unknown') AS iso_week_label, d + 1 - isodow(d)::INTEGER AS week_start_date,
    day(d)::INTEGER AS day_of_month, isodow(d)::INTEGER AS iso_day_of_week,
    coalesce(strftime(d, '%A'), 'Unknown') AS day_name, isodow(d) > 5 AS is_weekend, day(d + 1) = 1 AS is_month_end
FROM days
