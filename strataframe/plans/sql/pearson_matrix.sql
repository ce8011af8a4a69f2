WITH subject AS (SELECT logerror, ${continuous_measures} FROM (${filled_pairs}))
SELECT column_a, column_b, count(a + b) AS n,
       if(min(a + 0 * b) < max(a + 0 * b) AND min(b + 0 * a) < max(b + 0 * a),
          corr(a, b), NULL) AS r
FROM (${cell_pairs})
GROUP BY column_a, column_b
