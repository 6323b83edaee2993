-- Every activity line with its trimmed, typed fields.
WITH trimmed AS (
    SELECT *, nullif(regexp_replace(
        COLUMNS('^(entity|iso_code|date|indicator|value)$'), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'
    ), '') AS "trimmed_\1"
    FROM hospital_activity
), typed AS (
    SELECT line_no, fetched_at, iso_code, date, indicator, value,
        trimmed_iso_code AS source_location_code,
        trimmed_entity AS location_name,
        trimmed_indicator AS source_indicator_label,
        CASE WHEN regexp_full_match(trimmed_date, '\d{4}-\d{2}-\d{2}')
            AND year(try_cast(trimmed_date AS DATE)) BETWEEN 1678 AND 2261
            THEN try_cast(trimmed_date AS DATE) END AS event_date,
        CASE WHEN regexp_full_match(trimmed_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(trimmed_value AS DOUBLE))
            THEN try_cast(trimmed_value AS DOUBLE) END AS metric_value
    FROM trimmed
)
SELECT *, source_location_code IS NOT NULL AND event_date IS NOT NULL
    AND source_indicator_label IS NOT NULL AND metric_value IS NOT NULL AS is_usable
FROM typed
