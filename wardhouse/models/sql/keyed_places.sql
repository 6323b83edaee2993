-- Countries and overrides with their keys.
WITH places AS (
    SELECT 1 AS feed_no, line_no, alpha_3 AS source_location_code, country_name AS location_name,
        alpha_2 AS iso_alpha_2, alpha_3 AS iso_alpha_3, 'Country' AS location_type, alpha_3 AS parent_iso_alpha_3,
        region, sub_region, intermediate_region, true AS has_population_data
    FROM stage_country_codes
    UNION ALL BY NAME
    SELECT 2 AS feed_no, source_code AS source_location_code, * EXCLUDE source_code FROM stage_location_overrides
)
SELECT row_number() OVER (ORDER BY source_location_code NULLS LAST, feed_no, line_no)::INTEGER AS location_key,
    * EXCLUDE (feed_no, line_no) REPLACE (coalesce(intermediate_region, 'Not applicable') AS intermediate_region)
FROM places
