WITH
json_objects AS (
    SELECT seq, topic, received_at, payload,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
           END AS body
    FROM broker_messages
),
decoded AS (
    SELECT seq, topic, received_at, payload, body, body IS NOT NULL AS readable,
           body ->> 'level' AS level, body ->> 'city' AS city, body ->> 'meter_id' AS meter_id,
           body ->> 'distributor_id' AS distributor_id,
           body ->> 'concentrator_id' AS concentrator_id,
           body ->> 'district' AS district, body ->> 'zone_type' AS zone_type,
           body ->> 'status' AS status, body ->> 'timestamp' AS timestamp,
           CASE WHEN json_type(body, 'cycle_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> 'cycle_id' AS BIGINT) END AS cycle_id,
           -- As JSON text a quoted number keeps its quotes, so the cast turns it down.
           TRY_CAST((body -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
           TRY_CAST((body -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
           TRY_CAST((body -> 'energy_consumption')::VARCHAR AS DOUBLE) AS energy_consumption,
           TRY_CAST((body -> 'voltage')::VARCHAR AS DOUBLE) AS voltage,
           TRY_CAST((body -> 'current')::VARCHAR AS DOUBLE) AS current
    FROM json_objects
),
instants AS (
    SELECT timestamp,
           TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d\d:\d\d)$') THEN timestamp
                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AS sent_at
    FROM (
        SELECT timestamp FROM meter_readings
        UNION SELECT timestamp FROM district_reports
        UNION SELECT timestamp FROM weather_observations
        UNION SELECT timestamp FROM news_bulletins
        UNION SELECT body ->> 'timestamp' FROM json_objects
    )
    WHERE regexp_full_match(
        timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
),
checked_readings AS NOT MATERIALIZED (
    SELECT *,
           list_count([cycle_id::VARCHAR, meter_id, distributor_id, concentrator_id, district,
                       zone_type, energy_consumption::VARCHAR, voltage::VARCHAR, current::VARCHAR,
                       timestamp]) < 10 AS missing,
           (voltage BETWEEN 170 AND 250) IS NOT TRUE AS bad_voltage,
           (current BETWEEN 0 AND 200) IS NOT TRUE AS bad_current,
           (energy_consumption BETWEEN 0 AND 10) IS NOT TRUE AS bad_energy,
           voltage * current / 1000 * 0.25 AS expected_energy,
           abs(energy_consumption - expected_energy) AS energy_consistency_error,
           (energy_consistency_error <= 0.5) IS NOT TRUE AS inconsistent,
           missing OR bad_voltage OR bad_current OR bad_energy OR inconsistent AS invalid
    FROM (
        SELECT 'stored' AS origin, * FROM meter_readings
        UNION ALL BY NAME SELECT 'streamed' AS origin, * FROM decoded
        WHERE topic = 'smart_meter_readings'
    )
    WHERE level = 'meter'
),
readings AS (SELECT * FROM checked_readings WHERE origin = 'stored'),
streamed_readings AS (SELECT * FROM checked_readings WHERE origin = 'streamed'),
billable AS (
    SELECT * FROM readings
    WHERE cycle_id IS NOT NULL AND meter_id IS NOT NULL AND NOT bad_energy
    QUALIFY row_number() OVER (
        PARTITION BY cycle_id, meter_id ORDER BY received_at DESC, seq DESC) = 1
),
cycle_quality AS (
    SELECT origin, cycle_id, count(*) AS total_records,
           count(*) FILTER (missing) AS missing_values_count,
           count(*) FILTER (bad_voltage) AS invalid_voltage_count,
           count(*) FILTER (bad_current) AS invalid_current_count,
           count(*) FILTER (bad_energy) AS invalid_energy_count,
           count(*) FILTER (inconsistent) AS inconsistent_energy_count,
           count(*) FILTER (invalid) AS invalid_records_count,
           100 * invalid_records_count / total_records AS invalid_rate,
           100 - invalid_rate AS quality_score,
           CASE WHEN quality_score >= 98 THEN 'excellent' WHEN quality_score >= 95 THEN 'good'
                WHEN quality_score >= 90 THEN 'acceptable' ELSE 'poor' END AS quality_status,
           count(DISTINCT meter_id) AS distinct_meters,
           count(DISTINCT district) AS district_count,
           count(DISTINCT zone_type) AS zone_type_count,
           total_records - distinct_meters AS duplicate_count,
           (SELECT count(*) FROM district_registry) - district_count AS missing_districts_count,
           100 * distinct_meters / (SELECT nullif(count(*), 0) FROM meter_registry)
               AS meter_coverage_rate
    FROM checked_readings
    WHERE cycle_id IS NOT NULL
    GROUP BY origin, cycle_id
),
representation AS (
    SELECT origin, cycle_id, district, zone_type, count(*) AS meter_count,
           avg(energy_consumption) AS avg_energy_per_meter,
           count(*) FILTER (status = 'overload') AS overload_count,
           count(*) FILTER (status = 'voltage_drop') AS voltage_drop_count,
           100 * meter_count / (SELECT nullif(count(*), 0) FROM meter_registry)
               AS meter_share_percent,
           100 * overload_count / meter_count AS overload_rate_percent,
           100 * voltage_drop_count / meter_count AS voltage_drop_rate_percent
    FROM checked_readings
    WHERE NOT missing
    GROUP BY origin, cycle_id, district, zone_type
),
district_rows AS (
    SELECT *,
           CASE WHEN 50 * coalesce(voltage_drop_count, 0) > coalesce(total_meters, 0)
                THEN 'voltage_risk'
                WHEN 50 * coalesce(overload_count, 0) > coalesce(total_meters, 0)
                THEN 'overload_risk'
                ELSE 'normal' END AS district_status
    FROM district_reports
    WHERE cycle_id IS NOT NULL AND district IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cycle_id, district ORDER BY received_at DESC, seq DESC) = 1
),
latest_states AS (
    SELECT district, cycle_id,
           coalesce(total_energy_consumption, 0) AS total_energy_consumption,
           coalesce(avg_voltage, 0) AS avg_voltage, coalesce(total_meters, 0) AS total_meters,
           coalesce(overload_count, 0) AS overload_count,
           coalesce(voltage_drop_count, 0) AS voltage_drop_count, district_status,
           coalesce(avg_voltage, 0) < 210 OR coalesce(voltage_drop_count, 0) > 0
               OR district_status <> 'normal' AS anomalous
    FROM district_rows
    QUALIFY cycle_id = max(cycle_id) OVER (PARTITION BY district)
),
features AS (
    SELECT cycle_id, district, zone_type, coalesce(avg_voltage, 220) AS avg_voltage,
           coalesce(avg_current, 0) AS avg_current, coalesce(total_meters, 0) AS total_meters,
           coalesce(overload_count, 0) AS overload_count,
           coalesce(voltage_drop_count, 0) AS voltage_drop_count,
           hour(received_at AT TIME ZONE 'UTC')::INT AS hour,
           (isodow(received_at AT TIME ZONE 'UTC') - 1)::INT AS dayofweek,
           total_energy_consumption
    FROM district_rows
    WHERE total_energy_consumption IS NOT NULL
),
zone_limits(zone_type, zone_limit) AS (VALUES ('Residential', 0.55), ('Commercial', 0.95)),
forecasts AS (
    SELECT * FROM forecast_log
    QUALIFY row_number() OVER (
        PARTITION BY predicted_cycle_id, district
        ORDER BY prediction_generated_at DESC, seq DESC) = 1
),
report_errors AS (
    SELECT DISTINCT r.seq, r.cycle_id, r.district, r.zone_type,
           coalesce(r.total_energy_consumption, 0) AS actual_consumption,
           coalesce(f.predicted_consumption, 0) AS predicted,
           actual_consumption::VARCHAR::DECIMAL(28, 12) AS exact_actual,
           abs(exact_actual - predicted::VARCHAR::DECIMAL(28, 12)) AS exact_error,
           exact_error::DOUBLE AS absolute_error,
           coalesce(100 * absolute_error / nullif(actual_consumption, 0), 0) AS percentage_error
    FROM district_reports r
    JOIN forecasts f ON f.predicted_cycle_id = r.cycle_id AND f.district = r.district
),
comparisons AS (SELECT * FROM report_errors WHERE seq IN (SELECT seq FROM district_rows)),
load_model_runs AS (SELECT * FROM model_runs WHERE task = 'energy_consumption_regression'),
bulletins AS (
    SELECT seq, received_at, title,
           coalesce(title, '') || ' ' || coalesce(description, '') AS text,
           -- Unlike Spark's, this lower() has no special cases for final sigma and dotted I.
           regexp_extract_all(lower(text), '[\pL\pN_]+') AS tokens,
           coalesce(category, 'unknown') AS category, coalesce(severity, 'low') AS severity,
           coalesce(district, 'unknown') AS district,
           CASE category WHEN 'incident' THEN 0.95 WHEN 'maintenance' THEN 0.70
                WHEN 'weather_risk' THEN 0.65 WHEN 'industrial_activity' THEN 0.60
                WHEN 'public_event' THEN 0.50 WHEN 'normal_news' THEN 0.10 ELSE 0.30 END
           * CASE coalesce(severity, 'low') WHEN 'high' THEN 1.00 WHEN 'medium' THEN 0.75
                  WHEN 'low' THEN 0.40 ELSE 0.50 END AS exact_risk
    FROM news_bulletins
),
items AS (SELECT * FROM bulletins WHERE regexp_matches(text, '[^\t-\r\x{85}\pZ]'))
