-- Every listing line with its status and, if that is 'ok', its typed fields.
WITH cut AS (
    SELECT line_no, line,
           regexp_extract_all(';' || line, ';("([^"]|"")*"|[^";]*)', 1) AS fields,
           list_transform(fields, lambda field:
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS texts
    FROM listing_lines
), judged AS (
    SELECT line_no,
           CASE WHEN coalesce(line, '') IN
                     ('', 'area;rooms;asking_price;days_listed;heating;upkeep;target')
                THEN 'skipped'
                WHEN len(fields) <> 7 OR array_to_string(fields, ';') <> line THEN 'bad_shape'
                WHEN NOT regexp_full_match(texts[1], '-?[0-9]{1,15}(\.[0-9]+)?')
                     OR NOT regexp_full_match(texts[2], '-?[0-9]{1,15}')
                     OR NOT regexp_full_match(texts[3], '-?[0-9]{1,15}')
                     OR NOT regexp_full_match(texts[4], '-?[0-9]{1,15}')
                THEN 'bad_number'
                ELSE 'ok' END AS status,
           if(status = 'ok', texts, NULL) AS kept
    FROM cut
)
SELECT line_no, status, CAST(kept[1] AS DOUBLE) AS area, CAST(kept[2] AS BIGINT) AS rooms,
       CAST(kept[3] AS BIGINT) AS asking_price, CAST(kept[4] AS BIGINT) AS days_listed,
       kept[5] AS heating, kept[6] AS upkeep, kept[7] AS target
FROM judged
