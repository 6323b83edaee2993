-- The key that each place code leads to.
SELECT source_location_code, min(location_key) AS location_key FROM keyed_places GROUP BY ALL
