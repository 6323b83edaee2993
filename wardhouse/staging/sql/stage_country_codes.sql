WITH trimmed AS (
    SELECT line_no,
        nullif(regexp_replace(COLUMNS(* EXCLUDE line_no), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '')
    FROM country_codes
)
SELECT line_no, name AS country_name, alpha_2, alpha_3, coalesce(region, 'Unclassified') AS region,
    coalesce(sub_region, 'Unclassified') AS sub_region, intermediate_region
FROM trimmed
WHERE alpha_3 IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY alpha_3)
