WITH known AS (SELECT * FROM features WHERE cycle_id < (SELECT max(cycle_id) FROM features)),
categories AS (
    SELECT *, (SELECT list(DISTINCT district ORDER BY district) FROM known) AS districts,
           (SELECT list(DISTINCT zone_type ORDER BY zone_type NULLS LAST) FROM known) AS zones
    FROM features
),
vectors AS (
    SELECT *, list_concat(
               list_transform(districts, lambda name: (name = district)::DOUBLE),
               list_transform(zones, lambda name: (name IS NOT DISTINCT FROM zone_type)::DOUBLE),
               [cycle_id, avg_voltage, avg_current, total_meters, overload_count,
                voltage_drop_count, hour, dayofweek]) AS dense
    FROM categories
)
SELECT cycle_id, district, len(dense) AS width,
       list_filter(range(len(dense)), lambda slot: dense[slot + 1] <> 0) AS slots,
       list_filter(dense, lambda value: value <> 0) AS slot_values,
       total_energy_consumption AS target
FROM vectors
