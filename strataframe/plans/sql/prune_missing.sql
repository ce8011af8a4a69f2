WITH candidates AS (
    SELECT COLUMNS(lambda name:
               name <> 'roomcnt' AND (name NOT LIKE '%typeid' OR name = 'buildingqualitytypeid'))
    FROM (${properties})
), subject AS (
    SELECT CASE WHEN count(COLUMNS(*)) OVER () >= round_even(count(*) OVER () / 2, 0)
                THEN COLUMNS(*) END
    FROM candidates
), width AS (
    SELECT CAST(count(*) - 1 AS INTEGER)
    FROM (
        SELECT column_name FROM (${cells})
        GROUP BY column_name HAVING count(text) >= round_even(count(*) / 2, 0)
    )
)
SELECT *, (FROM width) AS columns_kept
FROM subject
WHERE ${filled_cells} - 1 >= round_even(0.75 * (FROM width), 0)
