WITH RECURSIVE links AS (
    SELECT source_code, first(parent_iso_alpha_3 ORDER BY line_no) AS parent
    FROM location_overrides
    WHERE source_code IS NOT NULL AND source_code NOT IN (SELECT alpha_3 FROM stage_country_codes)
    GROUP BY ALL
), walks AS (
    SELECT source_code, parent, [source_code] AS passed FROM links
    UNION ALL
    SELECT walks.source_code, links.parent, list_append(passed, links.source_code)
    FROM walks JOIN links ON links.source_code = walks.parent
    WHERE NOT list_contains(passed, walks.parent)
)
SELECT source_code,
    CASE WHEN alpha_3 IS NOT NULL THEN 'resolved' WHEN list_contains(passed, parent) THEN 'cycle'
        ELSE 'dangling' END AS status,
    alpha_3 AS root_code, region AS root_region, if(alpha_3 IS NULL, NULL, len(passed))::INTEGER AS depth
FROM walks LEFT JOIN stage_country_codes ON alpha_3 = parent
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY source_code)
