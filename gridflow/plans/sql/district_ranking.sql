SELECT cycle_id, district, zone_type, total_energy_consumption,
       row_number() OVER (
           PARTITION BY cycle_id ORDER BY total_energy_consumption DESC NULLS LAST, district)
           AS position
FROM district_rows
