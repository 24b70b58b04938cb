WITH published AS (
    SELECT seq, district, coalesce(sent_at, received_at) AS published_at
    FROM news_bulletins LEFT JOIN instants USING (timestamp)
),
states AS (
    SELECT *, coalesce(sent_at, received_at) AS stated_at
    FROM district_rows LEFT JOIN instants USING (timestamp)
    QUALIFY cycle_id = max(cycle_id) OVER (PARTITION BY district, stated_at)
)
SELECT p.seq, p.district, published_at, cycle_id AS state_cycle_id, avg_voltage, voltage_drop_count,
       (epoch_us(published_at) - epoch_us(stated_at)) / 1e6 AS state_age_seconds
FROM published p ASOF LEFT JOIN states s ON s.district = p.district AND stated_at <= published_at
