SELECT district,
       row_number() OVER (ORDER BY predicted_consumption DESC NULLS LAST, district) AS position,
       predicted_cycle_id, based_on_cycle_id, zone_type, predicted_consumption,
       latest_real_consumption, prediction_generated_at
FROM forecasts
WHERE predicted_cycle_id = (SELECT max(predicted_cycle_id) FROM forecast_log)
