SELECT column_name, value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS frequency_rank
FROM (${described_properties})
UNPIVOT (value FOR column_name IN (
    propertycountylandusecode, propertyzoningdesc, propertylandusedesc
))
GROUP BY column_name, value
