WITH sources AS (
    SELECT source_name, bool_or(enabled) AS is_enabled, max(fetched_at_utc) AS last_fetched
    FROM (
        SELECT source_name, false AS enabled, fetched_at_utc FROM meta_ingestion_runs WHERE source_name IS NOT NULL
        UNION ALL SELECT source_name, enabled, NULL FROM source_registry WHERE enabled
    )
    GROUP BY ALL
)
SELECT *, trunc(epoch(TIMESTAMP '2024-07-15' - last_fetched))::BIGINT AS age_seconds,
    CASE WHEN last_fetched IS NULL THEN 'never' WHEN last_fetched < TIMESTAMP '2024-07-08' THEN 'stale'
        ELSE 'fresh' END AS status
FROM sources
