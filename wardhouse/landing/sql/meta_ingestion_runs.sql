WITH objects AS (
    SELECT line_no, try_cast(line AS JSON) AS entry FROM ingestion_manifest WHERE json_type(entry) = 'OBJECT'
)
SELECT line_no, entry ->> 'run_id' AS run_id, entry ->> 'source_name' AS source_name, entry ->> 'url' AS url,
    make_timestamp(epoch_us(try_cast(entry ->> 'fetched_at_utc' AS TIMESTAMPTZ))) AS fetched_at_utc,
    entry ->> 'landing_path' AS landing_path,
    try_cast(entry ->> 'bytes_downloaded' AS BIGINT) AS bytes_downloaded, entry ->> 'sha256' AS sha256,
    try_cast(entry ->> 'http_status' AS BIGINT) AS http_status, try_cast(entry ->> 'attempts' AS BIGINT) AS attempts,
    try_cast(entry ->> 'duration_seconds' AS DOUBLE) AS duration_seconds,
    try_cast(entry ->> 'content_changed' AS BOOLEAN) AS content_changed,
    try_cast(entry ->> 'from_cache' AS BOOLEAN) AS from_cache
FROM objects
