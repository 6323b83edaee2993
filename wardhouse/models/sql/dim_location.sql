SELECT *,
    coalesce(source_location_code IN (
        SELECT source_location_code FROM stage_hospital_activity WHERE metric_value >= 0
    ), false) AS reports_hospital_activity,
    if(iso_alpha_3 IS NULL, 'config/location_overrides.csv', 'ISO 3166-1') AS classification_source
FROM keyed_places
UNION ALL BY NAME
SELECT -1 AS location_key, 'UNKNOWN' AS source_location_code, 'Unknown' AS location_name, 'Unknown' AS location_type,
    'Unknown' AS region, 'Unknown' AS sub_region, 'Unknown' AS intermediate_region, false AS has_population_data,
    false AS reports_hospital_activity, 'system' AS classification_source
