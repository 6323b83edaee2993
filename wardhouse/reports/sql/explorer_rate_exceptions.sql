WITH listed AS (
    SELECT location_key, indicator_key, location_name, indicator_name, denominator_agreement,
        publisher_implied_population, reference_population, round(median_variance_pct, 2) AS median_variance_pct,
        rows_compared, denominator_agreement = 'Definitional mismatch' AND source_location_code <> 'XDM'
            AS is_new_mismatch
    FROM mart_rate_reconciliation
    WHERE denominator_agreement <> 'Aligned'
)
SELECT row_number() OVER (ORDER BY abs(median_variance_pct) DESC, location_key, indicator_key) AS position, *
FROM listed
