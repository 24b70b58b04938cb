SELECT seq, cycle_id, district, actual_consumption, predicted AS predicted_consumption,
       percentage_error
FROM report_errors
WHERE exact_actual > 0 AND exact_error > 0.15 * exact_actual
