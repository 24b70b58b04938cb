SELECT seq, level, cycle_id, city, meter_id, distributor_id, concentrator_id, district, zone_type,
       latitude, longitude, energy_consumption, voltage, current, status, timestamp,
       sent_at AS event_time
FROM streamed_readings LEFT JOIN instants USING (timestamp)
