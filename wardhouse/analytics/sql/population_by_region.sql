WITH estimates AS (
    SELECT region, calendar_year, population AS people, EXISTS (
        SELECT 1 FROM fct_hospital_activity f WHERE f.location_key = p.location_key AND year(event_date) = calendar_year
    ) AS reports
    FROM fct_population_annual p JOIN dim_location USING (location_key)
)
SELECT region, calendar_year, count(*) AS countries, sum(people)::BIGINT AS population,
    count(*) FILTER (reports) AS reporting_countries, sum(if(reports, people, 0))::BIGINT AS reporting_population,
    100 * reporting_population::DOUBLE / nullif(population, 0) AS reporting_share_pct
FROM estimates
GROUP BY region, calendar_year
