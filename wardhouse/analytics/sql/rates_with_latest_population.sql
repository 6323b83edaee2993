WITH uncovered AS (
    SELECT f.* EXCLUDE (population, derived_per_million), year(event_date)::INTEGER AS fact_year
    FROM fct_hospital_activity f JOIN dim_location USING (location_key)
    WHERE is_population_unknown AND iso_alpha_3 IS NOT NULL
)
SELECT f.source_location_code, event_date, indicator_code, calendar_year AS population_year, population,
    fact_year - calendar_year AS years_old, reported_value / (population / 1e6) AS derived_per_million,
    100 * (derived_per_million - reported_per_million) / nullif(reported_per_million, 0) AS rate_variance_pct
FROM uncovered f
ASOF LEFT JOIN (SELECT * FROM fct_population_annual WHERE population > 0) p
    ON p.location_key = f.location_key AND fact_year > calendar_year
