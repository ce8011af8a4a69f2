SELECT column_name, count(*) - count(text) AS num_rows_missing,
       100 * num_rows_missing / count(*) AS percent_rows_missing,
       percent_rows_missing > 75 AS over_limit
FROM (${property_cells})
WHERE column_name <> 'id'
GROUP BY column_name
