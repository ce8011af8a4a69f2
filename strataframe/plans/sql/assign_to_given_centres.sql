WITH measured AS (
    SELECT customer_id,
           list_transform(
               [[20, 20, 80], [30, 120, 90], [40, 60, 50], [50, 120, 10], [70, 20, 20]],
               lambda centre: (age - centre[1]) ^ 2 + (annual_income - centre[2]) ^ 2
                              + (spending_score - centre[3]) ^ 2
           ) AS distances,
           list_min(distances) AS nearest
    FROM mall_customers
)
SELECT customer_id, if(nearest IS NULL, NULL, list_position(distances, nearest) - 1) AS cluster,
       nearest AS squared_distance
FROM measured
