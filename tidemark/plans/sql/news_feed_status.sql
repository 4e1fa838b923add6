-- Fetches and items per news-watched ticker and UTC fetch date; empty feeds flagged.
WITH p AS (
  SELECT ticker, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN json_array_length(payload) ELSE 0 END AS items
  FROM news_payloads),
d AS (SELECT DISTINCT fetch_date FROM p),
w AS (SELECT symbol FROM instruments WHERE watch_news),
c AS (SELECT fetch_date, ticker, count(*) AS fetches, CAST(sum(items) AS BIGINT) AS items FROM p GROUP BY ALL)
SELECT d.fetch_date, w.symbol AS ticker, coalesce(c.fetches, 0) AS fetches, coalesce(c.items, 0) AS items,
       coalesce(c.items, 0) = 0 AS is_empty
FROM d, w LEFT JOIN c ON c.fetch_date = d.fetch_date AND c.ticker = w.symbol
