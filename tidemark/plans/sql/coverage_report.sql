-- Stored history per active watched symbol.
WITH b AS (SELECT ticker AS symbol, count(*) AS bars, max(ts) AS last_bar_ts FROM lake_bars GROUP BY 1),
n AS (SELECT trim(ticker) AS symbol, count(*) AS headlines, max(ts) AS last_news_ts FROM lake_news GROUP BY 1)
SELECT i.symbol, coalesce(b.bars, 0) AS bars, b.last_bar_ts, coalesce(n.headlines, 0) AS headlines, n.last_news_ts
FROM instruments i LEFT JOIN b ON b.symbol = i.symbol LEFT JOIN n ON n.symbol = i.symbol
WHERE i.active AND (i.watch_prices OR i.watch_news)
