-- Each timed headline with the latest bar of its trimmed ticker at or before publication
-- (ties by untrimmed ticker), its 21-bar average and verdict; null bar columns when none.
WITH b AS (
  SELECT trim(ticker) AS t, ticker AS raw, ts, close,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,6)) END AS c6
  FROM lake_bars),
w AS (
  SELECT t, raw, ts, close, c6, count(c6) OVER f AS n, sum(c6) OVER f AS s
  FROM b WINDOW f AS (PARTITION BY t ORDER BY ts, raw ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
lab AS (
  SELECT t, raw, ts, close,
         CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS sma_20,
         CASE WHEN c6 * n > s THEN 'APPROVE - Bullish Trend' ELSE 'REJECT - Bearish Trend' END AS entry_advice
  FROM w),
nw AS (SELECT trim(ticker) AS ticker, ts AS news_ts, title FROM lake_news WHERE ts IS NOT NULL)
SELECT nw.ticker, nw.news_ts, nw.title, x.ts AS bar_ts, x.close, x.sma_20, x.entry_advice
FROM nw LEFT JOIN LATERAL (
  SELECT ts, close, sma_20, entry_advice FROM lab
  WHERE lab.t = nw.ticker AND lab.ts <= nw.news_ts
  ORDER BY lab.ts DESC, lab.raw DESC LIMIT 1) x ON true
