WITH binned AS (
    SELECT ${error_band} AS logerror_bin, regionidzip, ${decade_label} AS decade,
           ${garage_label} AS garage_bin, heatingorsystemdesc, bathroomcnt, bedroomcnt, logerror
    FROM (${filled_pairs})
)
SELECT * EXCLUDE (logerror), count(*) AS n, min(logerror) AS min_logerror,
       max(logerror) AS max_logerror
FROM binned
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
