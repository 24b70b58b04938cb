WITH lit AS (
    SELECT *, CASE WHEN exact_actual <= 0 OR exact_error < 0.05 * exact_actual THEN 'green'
                   WHEN exact_error <= 0.15 * exact_actual THEN 'orange' ELSE 'red' END AS light
    FROM comparisons
)
SELECT district, list(cycle_id ORDER BY cycle_id) AS cycle_ids,
       list(actual_consumption ORDER BY cycle_id) AS actuals,
       list(predicted ORDER BY cycle_id) AS predictions, max(cycle_id) AS latest_cycle_id,
       arg_max(absolute_error, cycle_id) AS absolute_error,
       arg_max(percentage_error, cycle_id) AS percentage_error, arg_max(light, cycle_id) AS light
FROM lit
GROUP BY district
