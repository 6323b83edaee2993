WITH cells AS (
    SELECT 'tiles' AS section, 'all' AS item, unnest(['fact_rows', 'locations', 'first_date', 'last_date']) AS cell,
        unnest([
            format('{:,}', fact_rows), format('{:,}', locations),
            strftime(first_date, '%-d %b %Y'), strftime(last_date, '%-d %b %Y')
        ]) AS shown
    FROM report_headline WHERE focus_code = 'XAV'
    UNION ALL
    SELECT 'peaks', indicator_name,
        unnest(['days_observed', 'peak_value', 'peak_value_date', 'peak_per_100k', 'mean_per_100k']),
        unnest([
            format('{:,}', days_observed), format('{:,}', round_even(peak_value, 0)::BIGINT),
            strftime(peak_value_date, '%-d %b %Y'), format('{:,.2f}', peak_per_100k), format('{:,.2f}', mean_per_100k)
        ])
    FROM mart_peak_pressure WHERE source_location_code = 'XAV'
)
SELECT section, item, cell, coalesce(shown, '-') AS shown FROM cells
