-- The profile of every column of "subject".
SELECT column_name,
       CASE max(type) WHEN 'VARCHAR' THEN 'text' WHEN 'DATE' THEN 'date' ELSE 'number' END AS kind,
       count(text) AS non_null,
       count(*) - count(text) AS num_rows_missing,
       100 * num_rows_missing / count(*) AS percent_rows_missing,
       percent_rows_missing > 75 AS mostly_missing,
       ${statistics}
FROM (${cells})
GROUP BY column_name
