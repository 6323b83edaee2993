-- Each source's checksum on its last line of the log.
SELECT source_name, last(sha256 ORDER BY line_no) AS logged FROM meta_ingestion_runs GROUP BY ALL
