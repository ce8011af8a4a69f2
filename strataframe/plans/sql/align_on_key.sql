SELECT *
FROM (
    SELECT parcelid, count(*) AS property_rows,
           first(taxvaluedollarcnt ORDER BY id) AS taxvaluedollarcnt
    FROM (${properties}) GROUP BY parcelid
) FULL JOIN (
    SELECT parcelid, count(*) AS sale_rows, max(transactiondate) AS last_sale
    FROM predictions_2017 GROUP BY parcelid
) USING (parcelid)
