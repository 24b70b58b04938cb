SELECT seq, readable, body ->> 'source' AS source, city, timestamp,
       coalesce(TRY_CAST((body -> 'temperature')::VARCHAR AS DOUBLE), 0) AS temperature,
       coalesce(TRY_CAST((body -> 'humidity')::VARCHAR AS DOUBLE), 0) AS humidity,
       coalesce(TRY_CAST((body -> 'cloudiness')::VARCHAR AS DOUBLE), 0) AS cloudiness,
       coalesce(TRY_CAST((body -> 'wind_speed')::VARCHAR AS DOUBLE), 0) AS wind_speed,
       body ->> 'weather_condition' AS weather_condition,
       ((body -> 'cooling_risk')::VARCHAR = 'true') IS TRUE AS cooling_risk,
       ((body -> 'heating_risk')::VARCHAR = 'true') IS TRUE AS heating_risk,
       ((body -> 'solar_variability_risk')::VARCHAR = 'true') IS TRUE AS solar_variability_risk,
       ((body -> 'wind_risk')::VARCHAR = 'true') IS TRUE AS wind_risk
FROM decoded
WHERE topic = 'weather_data'
