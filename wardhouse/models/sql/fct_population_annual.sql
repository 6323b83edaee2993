WITH whole AS (
    SELECT iso_alpha_3 AS source_location_code, calendar_year, round_even(population, 0)::BIGINT AS people
    FROM stage_population
    WHERE NOT is_aggregate AND population > 0 AND population < 1e18
)
SELECT coalesce(location_key, -1) AS location_key, calendar_year, people AS population,
    people / 1e6 AS population_millions, source_location_code
FROM whole LEFT JOIN place_keys USING (source_location_code)
