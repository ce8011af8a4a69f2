SELECT column_name, count(*) AS rows_seen, count(*) - count(text) AS num_rows_missing,
       100 * num_rows_missing / rows_seen AS percent_rows_missing, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM (${property_cells})
WHERE column_name <> 'id'
GROUP BY column_name
