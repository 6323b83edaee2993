WITH strays AS (
    SELECT source_location_code, count(*) AS staged_rows, count(DISTINCT (event_date, base_indicator_code))
        AS fact_rows,
        min(event_date) AS first_date, max(event_date) AS last_date, arg_max(location_name, line_no) AS latest_name
    FROM stage_hospital_activity ANTI JOIN keyed_places USING (source_location_code)
    WHERE metric_value >= 0
    GROUP BY ALL
), loose AS (
    SELECT source_location_code, location_key, translate(
        regexp_replace(source_location_code, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS folded
    FROM (SELECT * FROM place_keys UNION ALL SELECT source_location_code, NULL FROM strays)
), suggestions AS (
    SELECT source_location_code, min(location_key) OVER (PARTITION BY folded) AS suggested_key FROM loose
)
SELECT * FROM strays JOIN suggestions USING (source_location_code)
