-- Daily point of control on the five newest dates of bars built from trade prints.
WITH p AS (
  SELECT DISTINCT tick_id, ticker, ts, price, qty, venue, conditions
  FROM trade_ticks WHERE price IS NOT NULL),
bars AS (
  SELECT ticker, to_timestamp((epoch_us(ts) - epoch_us(ts) % 120000000) // 1000000) AS ts,
         first(price ORDER BY ts DESC, tick_id DESC, price DESC) AS close, CAST(sum(qty) AS BIGINT) AS volume
  FROM p GROUP BY 1, 2),
b AS (SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, close, volume FROM bars),
d AS (SELECT DISTINCT date FROM b ORDER BY date DESC LIMIT 5),
lv AS (
  SELECT ticker, date,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL
              ELSE CAST(round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS price_level,
         CAST(sum(volume) AS BIGINT) AS total
  FROM b WHERE date IN (SELECT date FROM d) GROUP BY ALL)
SELECT date, ticker, price_level AS POC_Price, total AS total_volume_at_level
FROM lv
QUALIFY row_number() OVER (PARTITION BY ticker, date
                           ORDER BY total DESC NULLS LAST, price_level ASC NULLS LAST) = 1
