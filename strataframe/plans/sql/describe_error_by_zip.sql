SELECT regionidzip, count(*) AS n, ${statistics}
FROM (SELECT regionidzip, logerror AS value FROM (${sale_pairs}))
WHERE regionidzip IS NOT NULL AND value IS NOT NULL
GROUP BY regionidzip
