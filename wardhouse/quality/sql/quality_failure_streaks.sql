WITH results AS (
    SELECT *, status <> 'pass' AS failed, count(*) FILTER (status = 'pass') OVER (
        PARTITION BY test_name ORDER BY executed_at, result_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_passes
    FROM (SELECT DISTINCT * FROM quality_history)
)
SELECT test_name, first(result_no ORDER BY executed_at, result_no) AS first_result_no,
    min(executed_at) AS first_failed_at, max(executed_at) FILTER (failed) AS last_failed_at,
    count(*) FILTER (failed) AS failed_runs, count(*) FILTER (status = 'error') AS error_runs,
    max(failing_rows) FILTER (failed) AS max_failing_rows, max(executed_at) FILTER (NOT failed) AS recovered_at
FROM results
GROUP BY test_name, earlier_passes
HAVING failed_runs > 0
