WITH loads AS (
    SELECT *, coalesce(sent_at, received_at) AS reported_at
    FROM district_rows LEFT JOIN instants USING (timestamp)
),
observed AS (
    SELECT *, coalesce(sent_at, received_at) AS observed_at
    FROM weather_observations LEFT JOIN instants USING (timestamp)
    QUALIFY row_number() OVER (
        PARTITION BY city, observed_at ORDER BY received_at DESC, seq DESC) = 1
)
SELECT cycle_id, district, l.city, total_energy_consumption, observed_at, temperature, humidity,
       cloudiness, wind_speed
FROM loads l ASOF LEFT JOIN observed o ON o.city = l.city AND observed_at <= reported_at
