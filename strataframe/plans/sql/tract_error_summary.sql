SELECT digits[1:1] AS state, digits[2:4] AS county, digits[5:10] AS tract, count(*) AS n,
       count(DISTINCT digits[11:14]) AS blocks, avg(logerror) AS mean_logerror,
       min(logerror) AS min_logerror, max(logerror) AS max_logerror,
       avg(10 ^ logerror) AS mean_error
FROM (SELECT logerror, ${census_digits} AS digits FROM (${sale_pairs}))
WHERE logerror IS NOT NULL AND digits IS NOT NULL
GROUP BY state, county, tract
