-- The first 20 news signals by newest date; titles over 50 characters cut to 47 and '...'.
WITH b AS (
  SELECT trim(ticker) AS t, ticker AS raw, ts, close,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,6)) END AS c6
  FROM lake_bars),
w AS (
  SELECT t, ts, close, c6, count(c6) OVER f AS n, sum(c6) OVER f AS s
  FROM b WINDOW f AS (PARTITION BY t ORDER BY ts, raw ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
lab AS (
  SELECT t AS ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, close,
         CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS sma_20,
         CASE WHEN c6 * n > s THEN 'APPROVE - Bullish Trend' ELSE 'REJECT - Bearish Trend' END AS entry_advice
  FROM w),
nw AS (
  SELECT trim(ticker) AS ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, title
  FROM lake_news WHERE ts IS NOT NULL),
sig AS (
  SELECT DISTINCT nw.ticker, nw.date, nw.title, lab.close, lab.sma_20, lab.entry_advice
  FROM nw JOIN lab ON nw.ticker = lab.ticker AND nw.date = lab.date),
top AS (
  SELECT * FROM sig
  ORDER BY date DESC, ticker COLLATE "binary" ASC NULLS FIRST, title COLLATE "binary" ASC NULLS FIRST,
           close ASC NULLS FIRST, sma_20 ASC NULLS FIRST
  LIMIT 20)
SELECT ticker, date,
       CASE WHEN length(title) > 50 THEN substr(title, 1, 47) || '...' ELSE title END AS title,
       close, sma_20, entry_advice
FROM top
