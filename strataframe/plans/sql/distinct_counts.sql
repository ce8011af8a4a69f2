SELECT column_name,
       count(DISTINCT if(type = 'DOUBLE' AND value = 0, '0.0', text)) AS n_distinct
FROM (${property_cells})
GROUP BY column_name
