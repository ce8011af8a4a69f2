WITH priced AS (SELECT * FROM (${sale_pairs}) WHERE logerror IS NOT NULL),
subgroups AS (
    SELECT regionidzip, count(*) AS n, avg(logerror) AS mean, stddev_samp(logerror) AS std,
           (SELECT avg(logerror) FROM priced) AS overall_mean
    FROM priced
    WHERE regionidzip IS NOT NULL
    GROUP BY regionidzip
)
${one_sample_tests}
