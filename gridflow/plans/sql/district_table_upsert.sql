SELECT cycle_id, district, seq, city, concentrator_id, zone_type, total_energy_consumption,
       avg_voltage, avg_current, total_meters, overload_count, voltage_drop_count, received_at
FROM district_rows
