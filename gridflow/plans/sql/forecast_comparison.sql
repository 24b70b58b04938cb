SELECT cycle_id, district, zone_type, actual_consumption, predicted AS predicted_consumption,
       absolute_error, percentage_error
FROM comparisons
