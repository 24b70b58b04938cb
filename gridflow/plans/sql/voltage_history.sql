SELECT district, list(cycle_id ORDER BY cycle_id) AS cycle_ids,
       list(avg_voltage ORDER BY cycle_id) AS voltages, count(*) AS point_count,
       min(avg_voltage) AS min_voltage, max(avg_voltage) AS max_voltage
FROM district_rows
WHERE avg_voltage IS NOT NULL
GROUP BY district
