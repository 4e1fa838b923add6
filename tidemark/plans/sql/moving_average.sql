-- Each stored bar with the mean usable close of it and the 20 bars before it.
WITH b AS (
  SELECT ticker, ts, close,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,6)) END AS c6
  FROM lake_bars)
SELECT ticker, ts, close,
       CASE WHEN count(c6) OVER f > 0 THEN CAST(sum(c6) OVER f AS DOUBLE) / count(c6) OVER f END AS sma_20
FROM b WINDOW f AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
