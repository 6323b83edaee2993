WITH cells AS (
    SELECT 'hospital_activity' AS feed, column_name, cell
    FROM hospital_activity UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no, fetched_at))))
    UNION ALL
    SELECT 'country_codes', column_name, cell
    FROM country_codes UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'location_overrides', column_name, cell
    FROM location_overrides UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'population_estimates', column_name, cell
    FROM population_estimates UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY feed, column_name, cell) AS copies,
        regexp_full_match(cell, '[\s\v\x{85}\pZ]*') AS is_blank
    FROM cells
)
SELECT feed, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (is_blank) AS blank_count,
    count(*) FILTER (NOT is_blank AND regexp_matches(cell, '^[\s\v\x{85}\pZ]|[\s\v\x{85}\pZ]$')) AS padded_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY copies DESC, cell) AS top_value, max(copies) AS top_count
FROM counted
GROUP BY feed, column_name
