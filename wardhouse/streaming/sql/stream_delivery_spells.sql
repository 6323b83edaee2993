WITH deliveries AS (
    SELECT source_location_code, fetched_at, count(*) AS sent,
        lag(fetched_at) OVER (PARTITION BY source_location_code ORDER BY fetched_at) AS earlier
    FROM typed_activity_lines
    WHERE source_location_code IS NOT NULL
    GROUP BY source_location_code, fetched_at
), spells AS (
    SELECT *, max(if(fetched_at <= earlier + INTERVAL 240 HOUR, NULL, fetched_at))
        OVER (PARTITION BY source_location_code ORDER BY fetched_at) AS first_fetched_at
    FROM deliveries
)
SELECT source_location_code, first_fetched_at, max(fetched_at) AS last_fetched_at, sum(sent)::BIGINT AS line_count
FROM spells
GROUP BY ALL
