WITH totals AS (
    SELECT unnest(['XAV', 'XZZ']) AS focus_code, count(*) AS fact_rows, count(DISTINCT location_key) AS locations,
        count(DISTINCT indicator_key) AS indicators, min(event_date) AS first_date, max(event_date) AS last_date
    FROM fct_hospital_activity
)
SELECT focus_code, if(location_key IS NULL, focus_code, location_name) AS focus_name, region AS focus_region,
    totals.* EXCLUDE focus_code
FROM totals LEFT JOIN dim_location ON source_location_code = focus_code
QUALIFY row_number() OVER (PARTITION BY focus_code ORDER BY location_key) = 1
