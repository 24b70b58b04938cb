WITH words AS (SELECT seq, list_filter(tokens, lambda token: len(token) > 1) AS words FROM items),
counts AS (
    SELECT seq, term, count(*) AS term_count
    FROM (
        SELECT seq, unnest(words || list_transform(
                   range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS term
        FROM words
    )
    GROUP BY seq, term
),
vocabulary AS (
    SELECT term, count(*) AS document_count,
           ln((1 + (SELECT count(*) FROM items)) / (1 + document_count)) + 1 AS rarity
    FROM counts
    GROUP BY term
    ORDER BY sum(term_count) DESC, term
    LIMIT 3000
)
SELECT seq, term, term_count, document_count,
       term_count * rarity / sqrt(sum((term_count * rarity) ^ 2) OVER (PARTITION BY seq)) AS weight
FROM counts JOIN vocabulary USING (term)
