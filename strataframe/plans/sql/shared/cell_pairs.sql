-- Every two number cells of each row of "subject", in alphabetical order of their columns.
WITH cells AS (${cells})
SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS a, b.value AS b
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.column_name < b.column_name
