SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, word) AS position,
       word, count(*) AS occurrences, count(DISTINCT seq) AS item_count
FROM (SELECT seq, category, unnest(tokens) AS word FROM bulletins)
WHERE len(word) >= 4
GROUP BY category, word
QUALIFY position <= 50
