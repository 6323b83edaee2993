WITH marked AS (
    SELECT *, metric_value IS DISTINCT FROM lag(metric_value) OVER figure AS begins,
        row_number() OVER figure AS position,
        count(*) OVER (PARTITION BY source_location_code, event_date, source_indicator_label) AS sent
    FROM typed_activity_lines
    WHERE is_usable
    WINDOW figure AS (PARTITION BY source_location_code, event_date, source_indicator_label ORDER BY line_no)
)
SELECT source_location_code, event_date, source_indicator_label, row_number() OVER starts AS version_no,
    line_no AS first_line_no, metric_value, lag(metric_value) OVER starts AS previous_value, fetched_at AS valid_from,
    lead(fetched_at) OVER starts AS valid_to, coalesce(lead(position) OVER starts, sent + 1) - position AS times_sent,
    lead(line_no) OVER starts IS NULL AS is_current
FROM marked
WHERE begins
WINDOW starts AS (PARTITION BY source_location_code, event_date, source_indicator_label ORDER BY line_no)
