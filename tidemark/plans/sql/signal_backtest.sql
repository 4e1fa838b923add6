-- Advice of the last bar ended by a headline, the next usable open, and the last usable close of that open's day.
WITH b AS (
  SELECT trim(ticker) AS t, ticker AS raw, ts, open, close,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,6)) END AS c6
  FROM lake_bars),
w AS (
  SELECT *, count(c6) OVER f AS n, sum(c6) OVER f AS s
  FROM b WINDOW f AS (PARTITION BY t ORDER BY ts, raw ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
h AS (SELECT row_number() OVER () AS id, trim(ticker) AS t, ticker, title, ts FROM lake_news WHERE ts IS NOT NULL),
advice AS (
  SELECT h.id, CASE WHEN w.c6 * w.n > w.s THEN 'APPROVE - Bullish Trend' ELSE 'REJECT - Bearish Trend' END AS entry_advice
  FROM h JOIN w ON w.t = h.t AND w.ts + INTERVAL 2 MINUTE <= h.ts
  QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY w.ts DESC, w.raw DESC) = 1),
entry AS (
  SELECT h.id, b.t, b.ts, b.raw, b.open
  FROM h JOIN b ON b.t = h.t AND b.ts >= h.ts AND isfinite(b.open) AND b.open > 0
  QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY b.ts, b.raw) = 1),
leave AS (
  SELECT e.id, b.ts, b.close
  FROM entry e JOIN b ON b.t = e.t AND (b.ts > e.ts OR (b.ts = e.ts AND b.raw >= e.raw)) AND isfinite(b.close) AND b.close > 0
    AND CAST(b.ts AT TIME ZONE 'UTC' AS DATE) = CAST(e.ts AT TIME ZONE 'UTC' AS DATE)
  QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY b.ts DESC, b.raw DESC) = 1)
SELECT h.ticker, h.title, h.ts, a.entry_advice, e.ts AS entry_ts, e.open AS entry_price, l.ts AS exit_ts, l.close AS exit_price,
       l.close / e.open - 1 AS return_rate
FROM h JOIN advice a ON a.id = h.id JOIN entry e ON e.id = h.id JOIN leave l ON l.id = h.id
