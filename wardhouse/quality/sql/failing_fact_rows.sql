WITH placed AS (
    SELECT f.*, location_type, region FROM fct_hospital_activity f JOIN dim_location USING (location_key)
), broken AS (
    SELECT 'unknown_member' AS rule, * FROM placed WHERE -1 IN (date_key, location_key, indicator_key)
    UNION ALL
    SELECT 'implausible_date', * FROM placed WHERE event_date NOT BETWEEN '2020-01-01' AND '2024-08-31'
    UNION ALL
    SELECT 'count_missing', * FROM placed WHERE reported_value IS NULL
    UNION ALL
    SELECT 'rate_off', * FROM placed WHERE abs(rate_variance_pct) > 5
    UNION ALL
    SELECT 'country_without_population', * FROM placed WHERE location_type = 'Country' AND population IS NULL
    UNION ALL
    SELECT 'place_without_region', * FROM placed WHERE location_key <> -1 AND coalesce(region, 'Unknown') = 'Unknown'
)
SELECT rule, source_location_code, event_date, indicator_code, location_key, reported_value, rate_variance_pct
FROM broken
