SELECT r.district, r.cycle_id,
       row_number() OVER (ORDER BY total_energy_consumption DESC NULLS LAST, r.district)
           AS position,
       r.zone_type, latitude, longitude, total_energy_consumption, r.avg_voltage, r.avg_current,
       r.total_meters, overload_count, voltage_drop_count, district_status,
       coalesce(l.status, 'unknown') AS cycle_status, predicted_consumption
FROM district_rows r
LEFT JOIN cycle_ledger l ON l.cycle_id = r.cycle_id
LEFT JOIN forecasts f ON f.predicted_cycle_id = r.cycle_id AND f.district = r.district
WHERE r.cycle_id = (SELECT max(cycle_id) FROM district_rows)
