WITH counts (feed, row_floor, rows_in, usable, winners, rows_out, outliers_flagged) AS (
    SELECT 'hospital_activity', 100000, count(*), count(*) FILTER (is_usable),
        count(DISTINCT (source_location_code, event_date, source_indicator_label)) FILTER (is_usable),
        (SELECT count(*) FROM stage_hospital_activity),
        (SELECT count(*) FROM stage_hospital_activity WHERE is_statistical_outlier)
    FROM typed_activity_lines
    UNION ALL
    SELECT 'country_codes', 200, (SELECT count(*) FROM country_codes),
        (SELECT count(*) FROM country_codes WHERE regexp_matches(alpha_3, '[^\s\v\x{85}\pZ]')), count(*), count(*), 0
    FROM stage_country_codes
    UNION ALL
    SELECT 'population_estimates', 15000, (SELECT count(*) FROM population_estimates),
        (SELECT count(*) FROM usable_population_lines), count(*), count(*), 0
    FROM stage_population
    UNION ALL
    SELECT 'location_overrides', 0, count(*), count(*), count(*), count(*), 0 FROM location_overrides
)
SELECT feed, rows_in, rows_in - usable AS nulls_dropped, usable - winners AS duplicates_dropped,
    winners - rows_out AS labels_rejected, rows_out, rows_in - rows_out AS rows_rejected, outliers_flagged,
    rows_in >= row_floor AS meets_floor
FROM counts
