WITH members (kind, member_key, code, label, detail, aggregation) AS (
    SELECT 'measure', indicator_key, indicator_code, indicator_name, measure_semantics, default_time_aggregation
    FROM dim_indicator WHERE indicator_key <> -1
    UNION
    SELECT 'place', location_key, source_location_code, location_name, region, NULL FROM mart_peak_pressure
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY label NULLS LAST, member_key) AS position, * EXCLUDE kind
FROM members
