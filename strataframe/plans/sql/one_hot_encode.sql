WITH cells AS (
    SELECT id, column_name, level
    FROM (${described_properties})
    UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        propertycountylandusecode, heatingorsystemdesc, propertylandusedesc
    ))
), encoded AS (
    SELECT column_name, list_sort(list_distinct(list(level)))[2:] AS levels
    FROM cells GROUP BY column_name
)
SELECT id, column_name,
       coalesce(
           array_to_string(list_transform(levels, lambda known: if(known = level, '1', '0')), ''),
           ''
       ) AS indicators,
       if(list_contains(levels, level), column_name || '_' || level, NULL) AS active
FROM cells JOIN encoded USING (column_name)
