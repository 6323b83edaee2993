SELECT row_number() OVER (ORDER BY status = 'pass', test_name, result_no)::INTEGER AS position,
    result_no, run_id, test_name, model, test_type, severity, status, failing_rows,
    count(*) FILTER (status = 'pass') OVER () AS checks_passed, count(*) OVER () AS checks_total
FROM (SELECT DISTINCT * FROM quality_history)
WHERE run_id = (SELECT run_id FROM quality_history ORDER BY executed_at DESC, result_no DESC LIMIT 1)
