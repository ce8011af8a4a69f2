WITH observations AS (${spending_by_level})
SELECT family AS category, level, point, n, bandwidth, x, density FROM (${densities})
