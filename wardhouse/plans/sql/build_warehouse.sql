WITH sizes (build_order, model, row_count) AS (
    SELECT 1, 'stg_hospital_activity', count(*) FROM stage_hospital_activity WHERE metric_value >= 0
    UNION ALL SELECT 2, 'stg_location', count(*) FROM keyed_places
    UNION ALL SELECT 3, 'stg_population', count(*) FROM fct_population_annual
    UNION ALL SELECT 4, 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 5, 'dim_location', count(*) FROM dim_location
    UNION ALL SELECT 6, 'dim_indicator', count(*) FROM dim_indicator
    UNION ALL SELECT 7, 'fct_population_annual', count(*) FROM fct_population_annual
    UNION ALL SELECT 8, 'fct_hospital_activity', count(*) FROM fct_hospital_activity
    UNION ALL SELECT 9, 'mart_monthly_activity', count(*) FROM mart_monthly_activity
    UNION ALL SELECT 10, 'mart_peak_pressure', count(*) FROM mart_peak_pressure
    UNION ALL SELECT 11, 'mart_location_coverage', count(*) FROM mart_location_coverage
    UNION ALL SELECT 12, 'mart_rate_reconciliation', count(*) FROM mart_rate_reconciliation
)
SELECT build_order, if(build_order <= 3, 'staging', 'marts') AS layer, model, row_count FROM sizes
