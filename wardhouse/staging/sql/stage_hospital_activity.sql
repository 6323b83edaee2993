SELECT line_no, source_location_code, location_name, event_date, source_indicator_label, indicator_code,
    base_indicator_code, reporting_frequency, care_setting, metric_type, unit, measure_semantics, metric_value,
    coalesce(modified_z > 10, false) AS is_statistical_outlier,
    metric_value < 0 AS is_negative_value
FROM scored_figures
