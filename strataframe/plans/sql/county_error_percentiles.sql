SELECT ${county_name} AS county_name, count(*) AS n,
       quantile_cont(logerror, 0.01) AS p01, quantile_cont(logerror, 0.05) AS p05,
       quantile_cont(logerror, 0.25) AS p25, quantile_cont(logerror, 0.5) AS p50,
       quantile_cont(logerror, 0.75) AS p75, quantile_cont(logerror, 0.95) AS p95,
       quantile_cont(logerror, 0.99) AS p99
FROM (${sale_pairs})
WHERE logerror IS NOT NULL
GROUP BY county_name
