SELECT row_number() OVER (ORDER BY received_at DESC, seq DESC) AS position, cycle_id, district,
       district_status AS alert_type, received_at AS created_at,
       cycle_id = (SELECT max(cycle_id) FROM district_rows) AS in_latest_cycle,
       concat(district, ' | ', district_status,
              ' | Consumption=', coalesce(total_energy_consumption, 0)::VARCHAR::DECIMAL(38, 2),
              ' kWh | Voltage=', coalesce(avg_voltage, 0)::VARCHAR::DECIMAL(38, 2), ' V') AS summary
FROM district_rows
WHERE district_status <> 'normal'
QUALIFY position <= 300
