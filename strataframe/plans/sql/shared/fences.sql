-- The quartiles of "value" in the window "peers", their fences and the signed distance beyond them.
quantile_cont(value, 0.25) OVER peers AS q1,
quantile_cont(value, 0.75) OVER peers AS q3,
q1 - 1.5 * (q3 - q1) AS lower_fence,
q3 + 1.5 * (q3 - q1) AS upper_fence,
CASE WHEN value > upper_fence THEN value - upper_fence
     WHEN value < lower_fence THEN value - lower_fence ELSE 0 END AS excess
