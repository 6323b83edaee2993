WITH sides (invariant, expected, actual) AS (
    SELECT 'star_join', (SELECT count(*) FROM fct_hospital_activity), count(*)
    FROM fct_hospital_activity JOIN dim_date USING (date_key) JOIN dim_location USING (location_key)
        JOIN dim_indicator USING (indicator_key)
    UNION ALL
    SELECT 'code_join', (SELECT count(*) FROM fct_hospital_activity WHERE location_key <> -1), count(*)
    FROM fct_hospital_activity f JOIN dim_location USING (source_location_code) WHERE f.location_key <> -1
    UNION ALL
    SELECT 'unit_pivot', (SELECT count(*) FROM stage_hospital_activity WHERE metric_value >= 0), 2 * count(*)
    FROM fct_hospital_activity
    UNION ALL
    SELECT 'fact_grain', count(*), count(DISTINCT (date_key, location_key, indicator_key)) FROM fct_hospital_activity
    UNION ALL
    SELECT 'monthly_days', (SELECT count(*) FROM fct_hospital_activity), coalesce(sum(days_observed), 0)::BIGINT
    FROM mart_monthly_activity
    UNION ALL
    SELECT 'unknown_members', 3, (SELECT count(*) FROM dim_date WHERE date_key = -1)
        + (SELECT count(*) FROM dim_location WHERE location_key = -1)
        + (SELECT count(*) FROM dim_indicator WHERE indicator_key = -1)
    UNION ALL
    SELECT 'calendar_steps', 0, count(*)
    FROM (SELECT 1 FROM dim_date WHERE date_key <> -1
        QUALIFY lead(full_date) OVER (ORDER BY full_date) <> full_date + 1)
    UNION ALL
    SELECT 'stock_totals', 0, count(total_value) FROM mart_monthly_activity WHERE NOT is_additive_over_time
    UNION ALL
    SELECT 'peaks_match', 0, count(*) FROM mart_peak_pressure p
    WHERE peak_value IS DISTINCT FROM (
        SELECT max(reported_value) FROM fct_hospital_activity f
        WHERE f.location_key = p.location_key AND f.indicator_key = p.indicator_key
    )
)
SELECT *, expected = actual AS holds FROM sides
