WITH months AS (
    SELECT source_location_code, strftime(event_date, '%Y-%m') AS year_month, count(*) AS facts_used,
        median(reported_value / (reported_per_million / 1e6)) AS implied_population
    FROM activity_readings
    WHERE reported_value > 0 AND reported_per_million > 0
    GROUP BY ALL
)
SELECT source_location_code, year_month, lag(year_month) OVER place AS previous_month, implied_population,
    lag(implied_population) OVER place AS previous_population,
    100 * (implied_population - previous_population) / previous_population AS change_pct, facts_used
FROM months
WINDOW place AS (PARTITION BY source_location_code ORDER BY year_month)
QUALIFY abs(change_pct) > 2
