-- One row per cell of the table "subject": its text and, in a number column, its value.
SELECT row_no, column_name, cell.type, cell.text, cell.value
FROM (
    SELECT row_number() OVER () AS row_no,
           {'type': typeof(COLUMNS(*)),
            'text': CAST(COLUMNS(*) AS VARCHAR),
            'value': CASE WHEN typeof(COLUMNS(*)) NOT IN ('VARCHAR', 'DATE')
                          THEN TRY_CAST(CAST(COLUMNS(*) AS VARCHAR) AS DOUBLE) END}
    FROM subject
) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
