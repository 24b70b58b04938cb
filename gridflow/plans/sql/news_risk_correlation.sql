SELECT seq, district, category, severity, exact_risk::DOUBLE AS risk_score,
       avg_voltage AS latest_avg_voltage,
       coalesce(voltage_drop_count, 0) AS latest_voltage_drop_count,
       coalesce(district_status, 'unknown') AS latest_district_status,
       anomalous IS TRUE AS correlated_with_physical_anomaly
FROM bulletins LEFT JOIN latest_states USING (district)
