WITH winners AS (
    SELECT *
    FROM (
        SELECT 'new' AS state, * FROM recognised_activity_lines
        UNION ALL SELECT 'old', * FROM recognised_activity_lines WHERE fetched_at < '2022-01-01'
    )
    QUALIFY line_no = max(line_no) OVER (PARTITION BY state, source_location_code, event_date, source_indicator_label)
), facts AS (
    SELECT state, source_location_code, event_date, base_indicator_code AS indicator_code,
        max(metric_value) FILTER (unit = 'Count') AS amount, max(metric_value) FILTER (unit <> 'Count') AS rate
    FROM winners
    WHERE metric_value >= 0 AND event_date < '2022-01-01'
    GROUP BY ALL
)
SELECT source_location_code, event_date, indicator_code,
    CASE WHEN o.state IS NULL THEN 'added' WHEN n.state IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.amount AS old_value, n.amount AS new_value, o.rate AS old_per_million, n.rate AS new_per_million
FROM (SELECT * FROM facts WHERE state = 'old') o
FULL JOIN (SELECT * FROM facts WHERE state = 'new') n USING (source_location_code, event_date, indicator_code)
WHERE o.amount IS DISTINCT FROM n.amount OR o.rate IS DISTINCT FROM n.rate
