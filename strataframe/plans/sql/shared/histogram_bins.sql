-- Left-closed, equal-width bins of "numbers" (column_name, value, bins).
SELECT column_name, bin, lower_edge, upper_edge,
       count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin = bins)) AS n
FROM (
    SELECT column_name, bin, low + (bin - 1) * ((high - low) / bins) AS lower_edge,
           if(bin = bins, high, low + bin * ((high - low) / bins)) AS upper_edge
    FROM (
        SELECT column_name, bins, CAST(unnest(range(1, bins + 1)) AS INTEGER) AS bin,
               if(min(value) < max(value), 0, 0.5) AS margin,
               min(value) - margin AS low, max(value) + margin AS high
        FROM numbers GROUP BY column_name, bins
    )
) JOIN numbers USING (column_name)
GROUP BY column_name, bin, lower_edge, upper_edge
