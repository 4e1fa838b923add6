-- Point of control for every ticker and date: greatest total, then lowest level, nulls last.
WITH p AS (
  SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL
              ELSE CAST(round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS price_level,
         CAST(sum(volume) AS BIGINT) AS total
  FROM lake_bars GROUP BY ALL)
SELECT date, ticker, price_level AS POC_Price, total AS total_volume_at_level
FROM p
QUALIFY row_number() OVER (PARTITION BY ticker, date
                           ORDER BY total DESC NULLS LAST, price_level ASC NULLS LAST) = 1
