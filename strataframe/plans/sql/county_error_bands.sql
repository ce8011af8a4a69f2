WITH latest AS (
    SELECT fips, logerror
    FROM (${properties}) JOIN (${study_sales}) USING (parcelid)
    WHERE logerror IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY transactiondate DESC, logerror) = 1
)
SELECT county_name, logerror_bin, count(*) AS n, min(logerror) AS min_logerror,
       max(logerror) AS max_logerror, max_logerror - min_logerror AS logerror_range
FROM (SELECT logerror, ${county_name} AS county_name, ${error_band} AS logerror_bin FROM latest)
WHERE logerror_bin IS NOT NULL
GROUP BY county_name, logerror_bin
