-- Distinct sales whose latest date lies in 2017.
SELECT parcelid, logerror, max(transactiondate) AS transactiondate
FROM (${sales})
GROUP BY parcelid, logerror
HAVING year(max(transactiondate)) = 2017
