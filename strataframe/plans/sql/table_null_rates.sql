WITH gaps AS (
    SELECT 'properties_2017' AS table_name, 38 AS column_count, 39 - ${filled_cells} AS missing
    FROM (${properties}) subject
    UNION ALL
    SELECT 'predictions_2017', 4, 4 - ${filled_cells} FROM (${sales}) subject
    UNION ALL
    SELECT 'mall_customers', 4, 5 - ${filled_cells} FROM mall_customers subject
    UNION ALL
    SELECT 'flowers', 5, 6 - ${filled_cells} FROM (${flowers}) subject
)
SELECT table_name, count(*) AS row_count, column_count,
       CAST(sum(missing) AS BIGINT) AS missing_cells,
       100 * missing_cells / (row_count * column_count) AS percent_missing,
       count(*) FILTER (missing = 0) AS complete_rows
FROM gaps
GROUP BY table_name, column_count
