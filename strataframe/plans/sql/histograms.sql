WITH numbers AS (
    SELECT *, 10 AS bins FROM (${size_and_tax_values}) WHERE value IS NOT NULL
    UNION ALL
    SELECT 'garagetotalsqft', garagetotalsqft, 30 FROM (${properties}) WHERE garagetotalsqft > 0
)
${histogram_bins}
