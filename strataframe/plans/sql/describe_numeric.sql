SELECT column_name, count(value) AS n, ${statistics}
FROM (${property_cells})
WHERE column_name <> 'id' AND type <> 'VARCHAR'
GROUP BY column_name
