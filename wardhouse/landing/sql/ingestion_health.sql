WITH runs AS (
    SELECT * FROM meta_ingestion_runs WHERE source_name IS NOT NULL AND run_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY source_name, run_id)
), linked AS (
    SELECT *, lag(bytes_downloaded) OVER (PARTITION BY source_name ORDER BY fetched_at_utc NULLS FIRST, line_no)
        AS earlier
    FROM runs
)
SELECT source_name, count(*) AS runs, count(*) FILTER (content_changed) AS changed_runs,
    count(*) FILTER (from_cache) AS cached_runs, count(*) FILTER (attempts > 1) AS retried_runs,
    count(DISTINCT sha256) AS distinct_payloads, sum(bytes_downloaded)::BIGINT AS total_bytes,
    median(duration_seconds) AS median_seconds, count(*) FILTER (2 * bytes_downloaded < earlier) AS shrunk_runs
FROM linked
GROUP BY source_name
