WITH priced AS (
    SELECT logerror, propertylandusedesc, (${census_digits})[2:4] AS county
    FROM (${sale_pairs}) WHERE logerror IS NOT NULL
), subgroups AS (
    SELECT category, level, count(*) AS n, avg(logerror) AS mean, stddev_samp(logerror) AS std,
           (SELECT avg(logerror) FROM priced) AS overall_mean,
           (SELECT stddev_samp(logerror) FROM priced) AS overall_std
    FROM priced UNPIVOT (level FOR category IN (propertylandusedesc, county))
    GROUP BY category, level
)
${one_sample_tests}
