-- News ticker values matching no active instrument, and what they would match once cleaned.
WITH c AS (SELECT ticker, count(*) AS rows FROM news_items WHERE ticker IS NOT NULL GROUP BY 1)
SELECT c.ticker, c.rows,
       CASE WHEN e.symbol IS NOT NULL THEN e.symbol ELSE k.symbol END AS cleaned_match,
       coalesce(NOT e.active, false) AS inactive
FROM c
LEFT JOIN instruments e ON e.symbol = c.ticker
LEFT JOIN instruments k ON k.symbol = translate(trim(c.ticker), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE e.symbol IS NULL OR NOT e.active
