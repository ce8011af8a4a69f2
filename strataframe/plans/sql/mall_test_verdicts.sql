SELECT category, level_a, level_b,
       concat(
           CASE reject WHEN true THEN 'Rejected' WHEN false THEN 'Not rejected'
                ELSE 'Not testable' END,
           printf(': mean spending_score is the same for %s %s and %s', category, level_a, level_b),
           printf(' (t=%.5f, p=%.5f)', t, p_value)
       ) AS verdict
FROM (${customer_group_tests})
