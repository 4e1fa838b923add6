-- Point of control per ticker on the five newest dates across all tickers.
WITH b AS (SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, close, volume FROM lake_bars),
d AS (SELECT DISTINCT date FROM b ORDER BY date DESC LIMIT 5),
p AS (
  SELECT ticker, date,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL
              ELSE CAST(round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS price_level,
         CAST(sum(volume) AS BIGINT) AS total
  FROM b WHERE date IN (SELECT date FROM d) GROUP BY ALL)
SELECT date, ticker, price_level AS POC_Price, total AS total_volume_at_level
FROM p
QUALIFY row_number() OVER (PARTITION BY ticker, date
                           ORDER BY total DESC NULLS LAST, price_level ASC NULLS LAST) = 1
