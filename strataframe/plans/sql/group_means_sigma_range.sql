WITH priced AS (SELECT * FROM (${filled_pairs}) WHERE logerror IS NOT NULL)
SELECT category, level, count(*) AS n, avg(logerror) AS mean,
       (SELECT avg(logerror) - 3 * stddev_samp(logerror) FROM priced) AS range_low,
       (SELECT avg(logerror) + 3 * stddev_samp(logerror) FROM priced) AS range_high
FROM priced
UNPIVOT (level FOR category IN (airconditioningdesc, heatingorsystemdesc, propertylandusedesc))
GROUP BY category, level
