-- The winning line of each figure, scored against its series.
WITH winners AS (
    SELECT *, count(*) OVER figure AS times_sent
    FROM recognised_activity_lines
    WINDOW figure AS (PARTITION BY source_location_code, event_date, source_indicator_label)
    QUALIFY line_no = max(line_no) OVER figure
), centres AS (
    SELECT source_location_code, source_indicator_label, median(metric_value) AS series_median
    FROM winners GROUP BY ALL
), spreads AS (
    SELECT source_location_code, source_indicator_label, series_median, count(*) AS series_rows,
        median(abs(metric_value - series_median)) AS series_mad
    FROM winners JOIN centres USING (source_location_code, source_indicator_label) GROUP BY ALL
)
SELECT *, 0.6745::DOUBLE * abs(metric_value - series_median) / nullif(series_mad, 0) AS modified_z
FROM winners JOIN spreads USING (source_location_code, source_indicator_label)
