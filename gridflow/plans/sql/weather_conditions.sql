SELECT seq, city, timestamp,
       CASE WHEN cloudiness > 75 AND humidity > 70 THEN 'cloudy' WHEN wind_speed > 35 THEN 'windy'
            WHEN temperature > 32 THEN 'hot' WHEN temperature < 10 THEN 'cold'
            WHEN cloudiness < 25 THEN 'clear' ELSE 'partly_cloudy' END AS weather_condition,
       (temperature >= 30) IS TRUE AS cooling_risk, (temperature <= 10) IS TRUE AS heating_risk,
       (cloudiness >= 70) IS TRUE AS solar_variability_risk, (wind_speed >= 35) IS TRUE AS wind_risk
FROM weather_observations
