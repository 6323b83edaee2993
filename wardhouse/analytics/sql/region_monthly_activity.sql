WITH countries AS (
    SELECT m.*, if(monthly_per_100k IS NOT NULL AND population > 0, population, NULL) AS weight
    FROM mart_monthly_activity m
    JOIN dim_location USING (location_key)
    LEFT JOIN fct_population_annual USING (location_key, calendar_year)
    WHERE iso_alpha_3 IS NOT NULL
), levels AS (
    SELECT 'sub_region' AS geo_level, * FROM countries
    UNION ALL SELECT 'region', * REPLACE ('All' AS sub_region) FROM countries
    UNION ALL SELECT 'world', * REPLACE ('All' AS region, 'All' AS sub_region) FROM countries
)
SELECT geo_level, region, sub_region, indicator_code, year_month, count(*) AS countries,
    sum(monthly_value) AS total_value, sum(weight)::BIGINT AS covered_population,
    sum(weight * monthly_per_100k) / sum(weight) AS weighted_per_100k
FROM levels
GROUP BY ALL
