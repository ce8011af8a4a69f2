SELECT garagetotalsqft, count(*) AS n,
       row_number() OVER (ORDER BY n DESC, garagetotalsqft) AS frequency_rank
FROM (${properties})
WHERE garagetotalsqft > 0
GROUP BY garagetotalsqft
