SELECT run_id, min(executed_at) AS started_at, count(*) AS total, count(*) FILTER (status = 'pass') AS passed,
    total - passed AS failed, count(*) FILTER (status <> 'pass' AND severity = 'warn') AS warnings,
    count(*) FILTER (status <> 'pass' AND severity = 'error') AS blocking, (blocking > 0)::INTEGER AS exit_code,
    sum(duration_seconds) AS total_seconds, first(test_name ORDER BY duration_seconds DESC, result_no) AS slowest_test
FROM (SELECT DISTINCT * FROM quality_history)
GROUP BY run_id
