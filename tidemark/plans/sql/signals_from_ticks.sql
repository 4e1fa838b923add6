-- The news signal judged against two-minute bars built from trade prints.
WITH p AS (
  SELECT DISTINCT tick_id, ticker, ts, price, qty, venue, conditions
  FROM trade_ticks WHERE price IS NOT NULL),
bars AS (
  SELECT ticker, to_timestamp((epoch_us(ts) - epoch_us(ts) % 120000000) // 1000000) AS ts,
         first(price ORDER BY ts DESC, tick_id DESC, price DESC) AS close
  FROM p GROUP BY 1, 2),
b AS (
  SELECT trim(ticker) AS t, ticker AS raw, ts, close,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,6)) END AS c6
  FROM bars),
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
  FROM lake_news WHERE ts IS NOT NULL)
SELECT DISTINCT nw.ticker, nw.date, nw.title, lab.close, lab.sma_20, lab.entry_advice
FROM nw JOIN lab ON nw.ticker = lab.ticker AND nw.date = lab.date
