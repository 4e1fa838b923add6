-- Bars per download run and price-watched ticker; empty feeds flagged.
WITH b AS (SELECT DISTINCT batch_id FROM vendor_bars),
w AS (SELECT symbol FROM instruments WHERE watch_prices),
c AS (SELECT batch_id, ticker, count(*) AS n FROM vendor_bars GROUP BY ALL)
SELECT b.batch_id, w.symbol AS ticker, coalesce(c.n, 0) AS rows, coalesce(c.n, 0) = 0 AS is_empty
FROM b, w LEFT JOIN c ON c.batch_id = b.batch_id AND c.ticker = w.symbol
