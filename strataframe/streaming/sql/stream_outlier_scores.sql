SELECT parcelid, logerror, transactiondate, loaddate, if(excess < 0, 'low', 'high') AS side,
       abs(excess) AS logerror_outlier
FROM (SELECT *, ${fences} FROM (SELECT *, logerror AS value FROM (${sales})) WINDOW peers AS ())
WHERE excess <> 0
