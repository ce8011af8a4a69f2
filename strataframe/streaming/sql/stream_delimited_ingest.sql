SELECT outcome, if(outcome = 'kept', class, NULL) AS target, count(*) AS n,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM (
    SELECT line_no, target AS class,
           CASE WHEN status <> 'ok' THEN status WHEN ${filled_cells} = 9 THEN 'kept'
                ELSE 'incomplete' END AS outcome
    FROM (${parsed_listings}) subject
)
GROUP BY ALL
