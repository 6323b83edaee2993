SELECT line_no, source_code, location_name, location_type, parent_iso_alpha_3, region, sub_region,
    coalesce(regexp_full_match(lower(has_population_data), '[\s\v\x{85}\pZ]*true[\s\v\x{85}\pZ]*'), false)
        AS has_population_data
FROM location_overrides
