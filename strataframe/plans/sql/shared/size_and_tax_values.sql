SELECT column_name, value
FROM (${properties}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (${size_and_tax_measures}))
