WITH children AS (
    SELECT parent_iso_alpha_3 AS parent_code, indicator_code, event_date, count(*) AS children_reporting,
        sum(reported_value) AS children_value
    FROM fct_hospital_activity JOIN dim_location USING (location_key)
    WHERE reported_value IS NOT NULL AND location_type = 'Sub-national' AND parent_iso_alpha_3 IS NOT NULL
    GROUP BY ALL
), parents AS (
    SELECT source_location_code AS parent_code, indicator_code, event_date, reported_value AS parent_value
    FROM fct_hospital_activity
)
SELECT *, 100 * children_value / nullif(parent_value, 0) AS share_pct,
    CASE WHEN parent_value IS NULL THEN 'no_parent_value' WHEN children_value > parent_value THEN 'exceeds_parent'
        ELSE 'within_parent' END AS status
FROM children LEFT JOIN parents USING (parent_code, indicator_code, event_date)
