SELECT *, iso_alpha_3 NOT IN (SELECT alpha_3 FROM stage_country_codes) AS is_aggregate
FROM usable_population_lines
QUALIFY line_no = max(line_no) OVER (PARTITION BY iso_alpha_3, calendar_year)
