SELECT parcelid, logerror, max(transactiondate) AS transactiondate, count(*) AS records
FROM (${sales})
GROUP BY parcelid, logerror
