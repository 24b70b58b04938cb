SELECT row_number() OVER (ORDER BY received_at DESC, seq DESC) AS position, seq, district, category,
       exact_risk::DOUBLE AS risk_score,
       concat(district, ' | ', category, ' | Risk=', round(exact_risk, 2), ' | ', title) AS summary
FROM (
    SELECT * FROM items
    QUALIFY row_number() OVER (PARTITION BY title, district ORDER BY received_at DESC, seq DESC) = 1
)
QUALIFY position <= 20
