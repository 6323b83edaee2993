-- The population lines that give a code, a year and a number.
WITH trimmed AS (
    SELECT line_no,
        nullif(regexp_replace(COLUMNS(* EXCLUDE line_no), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '')
    FROM population_estimates
), numbers AS (
    SELECT *, try_cast(year AS DOUBLE) AS year_number, try_cast(value AS DOUBLE) AS population
    FROM trimmed
    WHERE regexp_full_match(COLUMNS(['year', 'value']), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT line_no, country_code AS iso_alpha_3, country_name AS location_name,
    try_cast(year_number AS INTEGER) AS calendar_year, population
FROM numbers
WHERE country_code IS NOT NULL AND isfinite(population)
    AND year_number = floor(year_number) AND year_number BETWEEN 1 AND 9999
