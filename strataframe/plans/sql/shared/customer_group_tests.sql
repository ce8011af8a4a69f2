WITH observations AS (${spending_by_level}),
levels (family, level, place) AS (
    VALUES ('male', '0', 1), ('male', '1', 2),
           ('age_binned', '<33', 1), ('age_binned', '33-40', 2), ('age_binned', '>40', 3),
           ('income_binned', '<40', 1), ('income_binned', '40-66', 2), ('income_binned', '>66', 3)
)
SELECT * RENAME (family AS category) FROM (${chosen_tests})
