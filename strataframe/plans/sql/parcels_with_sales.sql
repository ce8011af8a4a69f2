SELECT id, parcelid, regionidzip, taxvaluedollarcnt, logerror, transactiondate,
       sales.parcelid IS NOT NULL AS sold
FROM (${properties}) LEFT JOIN (${sales}) sales USING (parcelid)
