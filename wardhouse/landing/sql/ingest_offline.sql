WITH newest AS (
    SELECT * FROM landing_files WHERE content <> ''
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT source_name, coalesce(url, '') AS url, if(file_id IS NULL, 'missing', 'cached') AS status, file_id,
    landing_path, strlen(content) AS bytes_downloaded, sha256(content) AS sha256,
    sha256(content) <> coalesce(logged, '') AS content_changed
FROM source_registry LEFT JOIN newest USING (source_name) LEFT JOIN logged_checksums USING (source_name)
WHERE enabled
