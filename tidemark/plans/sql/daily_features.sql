-- One row per ticker and date: last usable close, volume, trend of the last bar, point of control, news verdicts.
WITH summary AS (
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
  FROM nw JOIN lab ON nw.ticker = lab.ticker AND nw.date = lab.date)
SELECT ticker, date, count(DISTINCT title) AS headlines,
       count(*) FILTER (WHERE entry_advice = 'APPROVE - Bullish Trend') AS approve,
       count(*) FILTER (WHERE entry_advice = 'REJECT - Bearish Trend') AS reject
FROM sig GROUP BY ALL),
b AS (
  SELECT trim(ticker) AS t, ticker AS raw, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, close, volume,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,6)) END AS c6
  FROM lake_bars),
a AS (
  SELECT *, avg(CAST(c6 AS DOUBLE)) OVER f AS sma, row_number() OVER (PARTITION BY t, date ORDER BY ts DESC, raw DESC) AS back
  FROM b WINDOW f AS (PARTITION BY t ORDER BY ts, raw ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
d AS (
  SELECT t, date, CAST(sum(volume) AS BIGINT) AS volume,
         arg_min(close, back) FILTER (WHERE c6 IS NOT NULL) AS close, max(sma) FILTER (WHERE back = 1) AS sma_20
  FROM a GROUP BY t, date),
p AS (
  SELECT t, date, CASE WHEN c6 IS NOT NULL
              THEN CAST(round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS level,
         CAST(sum(volume) AS BIGINT) AS total
  FROM b GROUP BY ALL),
poc AS (
  SELECT * FROM p
  QUALIFY row_number() OVER (PARTITION BY t, date ORDER BY total DESC NULLS LAST, level ASC NULLS LAST) = 1)
SELECT d.t AS ticker, d.date, d.close, d.volume, d.sma_20, poc.level AS POC_Price, poc.total AS total_volume_at_level,
       coalesce(s.headlines, 0) AS headlines, coalesce(s.approve, 0) AS approve, coalesce(s.reject, 0) AS reject
FROM d JOIN poc ON poc.t = d.t AND poc.date = d.date
LEFT JOIN summary s ON s.ticker = d.t AND s.date = d.date
