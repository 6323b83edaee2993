-- The usable lines whose label is in the vocabulary, with its meaning.
SELECT * EXCLUDE (line_count, is_recognised, is_usable, iso_code, date, indicator, value)
FROM typed_activity_lines JOIN parse_indicator_labels USING (source_indicator_label)
WHERE is_usable AND is_recognised
