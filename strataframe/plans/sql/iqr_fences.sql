WITH numbers AS (${size_and_tax_values})
${outlier_counts}
