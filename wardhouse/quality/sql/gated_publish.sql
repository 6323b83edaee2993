WITH candidates AS (
    SELECT 1 AS release_no, * FROM fct_hospital_activity
    WHERE location_key <> -1 AND event_date BETWEEN '2020-01-01' AND '2024-08-31'
    UNION ALL SELECT 2, * FROM fct_hospital_activity
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY release_no, date_key, location_key, indicator_key) AS copy_no
    FROM candidates
), checked AS (
    SELECT release_no, count(copy_no) AS candidate_rows, count(*) FILTER (copy_no = 2) AS repeated_keys,
        count(*) FILTER (least(date_key, location_key, indicator_key) = -1) AS unknown_rows,
        count(*) FILTER (event_date NOT BETWEEN '2020-01-01' AND '2024-08-31') AS implausible_rows,
        count(*) FILTER (abs(rate_variance_pct) > 10) AS warning_rows,
        repeated_keys + unknown_rows + implausible_rows = 0 AS is_published
    FROM (VALUES (1), (2)) releases (release_no) LEFT JOIN numbered USING (release_no)
    GROUP BY release_no
)
SELECT *, max(release_no) FILTER (is_published) OVER so_far AS visible_release,
    arg_max(candidate_rows, release_no) FILTER (is_published) OVER so_far AS visible_rows
FROM checked
WINDOW so_far AS (ORDER BY release_no)
