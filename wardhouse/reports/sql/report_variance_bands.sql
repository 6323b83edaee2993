WITH bands (band_order, band, above, up_to) AS (
    VALUES (1, 'Within 1%', -1, 1), (2, '1% to 5%', 1, 5), (3, '5% to 10%', 5, 10), (4, 'Over 10%', 10, 'inf'::DOUBLE)
)
SELECT band_order, band, count(*) AS rows_in_band,
    round(10000 * count(*) / (SELECT count(rate_variance_pct) FROM fct_hospital_activity)) / 100 AS pct_of_rows
FROM fct_hospital_activity JOIN bands ON abs(rate_variance_pct) > above AND abs(rate_variance_pct) <= up_to
GROUP BY band_order, band
