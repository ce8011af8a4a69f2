SELECT CAST(39 - ${filled_cells} AS INTEGER) AS num_cols_missing,
       100 * num_cols_missing / 38 AS percent_cols_missing,
       count(*) AS n,
       percent_cols_missing > 50 AS over_limit
FROM (${properties}) subject
GROUP BY ALL
