WITH reports AS (
    SELECT source_location_code, event_date, base_indicator_code AS indicator_code, fetched_at,
        arg_max(metric_value, line_no) FILTER (unit = 'Count') AS reported_value,
        arg_max(metric_value, line_no) FILTER (unit = 'Per million') AS reported_per_million
    FROM recognised_activity_lines
    GROUP BY ALL
)
SELECT r.*, population,
    100 * (reported_value / (nullif(population, 0) / 1e6) - reported_per_million) / nullif(reported_per_million, 0)
        AS rate_variance_pct
FROM reports r
JOIN fct_population_annual p ON p.source_location_code = r.source_location_code AND calendar_year = year(event_date)
WHERE reported_value >= 0 AND reported_per_million > 0 AND abs(rate_variance_pct) > 10
