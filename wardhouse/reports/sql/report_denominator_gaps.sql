WITH gaps AS (
    SELECT location_name, denominator_agreement, max(publisher_implied_population) AS publisher_population,
        max(reference_population) AS reference_population, avg(median_variance_pct) AS gap,
        sum(rows_compared)::BIGINT AS rows_compared
    FROM mart_rate_reconciliation
    WHERE denominator_agreement <> 'Aligned'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY abs(gap) DESC, location_name NULLS LAST, denominator_agreement)::INTEGER AS position,
    * EXCLUDE (gap, rows_compared), round(gap, 1) AS median_variance_pct, rows_compared
FROM gaps
QUALIFY position <= 6
