SELECT source_name, count(*) AS line_count, max(line_no) AS last_line_no, last(run_id ORDER BY line_no) AS last_run_id,
    last(sha256 ORDER BY line_no) AS last_sha256, max(fetched_at_utc) AS newest_fetched_at,
    count(*) FILTER (content_changed) AS changed_lines
FROM meta_ingestion_runs
WHERE source_name IS NOT NULL
GROUP BY ALL
