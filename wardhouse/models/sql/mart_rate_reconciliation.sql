WITH compared AS (
    SELECT *, rate_variance_pct AS gap FROM fct_hospital_activity WHERE gap IS NOT NULL
), series AS (
    SELECT location_key, indicator_key, count(*) AS rows_compared, avg(gap) AS mean_variance_pct,
        median(gap) AS median_variance_pct, min(gap) AS min_variance_pct, max(gap) AS max_variance_pct,
        max(abs(gap)) AS max_abs_variance_pct, count(*) FILTER (abs(gap) > 5) AS rows_over_5pct,
        round(10000 * (rows_compared - rows_over_5pct) / rows_compared) / 100 AS pct_within_5pct,
        round(median(reported_value / (reported_per_million / 1e6))) AS publisher_implied_population,
        round(median(population::DOUBLE)) AS reference_population
    FROM compared
    GROUP BY location_key, indicator_key
)
SELECT location_key, location_name, source_location_code, region, indicator_key, indicator_code, indicator_name,
    series.* EXCLUDE (location_key, indicator_key),
    CASE WHEN abs(median_variance_pct) <= 2 THEN 'Aligned' WHEN abs(median_variance_pct) <= 10 THEN 'Vintage difference'
        ELSE 'Definitional mismatch' END AS denominator_agreement
FROM series JOIN dim_location USING (location_key) JOIN dim_indicator USING (indicator_key)
