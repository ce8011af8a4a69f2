WITH subject AS (SELECT * FROM (${properties}) ORDER BY id LIMIT 5),
shown AS (
    SELECT column_name,
           list(
               CASE WHEN value = 0 THEN '0'
                    WHEN type = 'DOUBLE' THEN regexp_replace(text, '\.0$', '') ELSE text END
               ORDER BY row_no
           ) AS texts
    FROM (${cells}) GROUP BY column_name
)
SELECT column_name, texts[1] AS row_1, texts[2] AS row_2, texts[3] AS row_3, texts[4] AS row_4,
       texts[5] AS row_5
FROM shown
