WITH RECURSIVE alerts AS (
    SELECT row_number() OVER (ORDER BY cycle_id, district) AS id, cycle_id, district,
           radians(g.latitude) AS latitude, radians(g.longitude) AS longitude
    FROM district_rows JOIN district_registry g USING (district)
    WHERE district_status = 'voltage_risk'
),
links AS (
    SELECT a.id, b.id AS other
    FROM alerts a JOIN alerts b ON b.cycle_id BETWEEN a.cycle_id - 1 AND a.cycle_id + 1
    WHERE sin((a.latitude - b.latitude) / 2) ^ 2
          + cos(a.latitude) * cos(b.latitude) * sin((a.longitude - b.longitude) / 2) ^ 2
          <= sin(2 / (2 * 6371)) ^ 2
),
reached(id, other) AS (
    SELECT id, id FROM alerts
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT a.cycle_id, a.district, arg_min(b.cycle_id, b.id) AS origin_cycle_id,
       arg_min(b.district, b.id) AS origin_district, count(*) AS alert_count,
       count(DISTINCT b.district) AS district_count, max(b.cycle_id) AS last_cycle_id
FROM reached r JOIN alerts a ON a.id = r.id JOIN alerts b ON b.id = r.other
GROUP BY a.cycle_id, a.district
