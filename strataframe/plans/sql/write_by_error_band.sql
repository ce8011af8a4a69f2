SELECT logerror_bin, count(*) AS n, count(DISTINCT parcelid) AS parcels,
       min(logerror) AS min_logerror, max(logerror) AS max_logerror
FROM (SELECT *, ${error_band} AS logerror_bin FROM (${sales}))
GROUP BY logerror_bin
