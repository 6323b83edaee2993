WITH judged AS (
    SELECT file_id, run_id, source_name, fetched_at, logged,
        CASE WHEN enabled IS NOT true THEN 'skipped' WHEN content <> '' THEN 'landed' ELSE 'empty' END AS status,
        if(status = 'landed', content, NULL) AS payload, sha256(payload) AS digest
    FROM landing_files LEFT JOIN source_registry USING (source_name) LEFT JOIN logged_checksums USING (source_name)
)
SELECT file_id, run_id, source_name, status, strlen(payload) AS bytes_downloaded, digest AS sha256,
    digest <> coalesce(lag(digest) OVER (PARTITION BY source_name, status ORDER BY fetched_at, file_id), logged, '')
        AS content_changed
FROM judged
