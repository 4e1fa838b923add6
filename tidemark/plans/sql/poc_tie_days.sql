-- Ticker-days where two or more non-null levels share the greatest non-null total.
WITH p AS (
  SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL
              ELSE CAST(round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS price_level,
         CAST(sum(volume) AS BIGINT) AS total
  FROM lake_bars GROUP BY ALL),
q AS (SELECT * FROM p WHERE price_level IS NOT NULL AND total IS NOT NULL),
m AS (SELECT ticker, date, max(total) AS top FROM q GROUP BY ALL)
SELECT q.ticker, q.date, count(*) AS tied_levels, min(q.price_level) AS POC_Price,
       max(m.top) AS total_volume_at_level
FROM q JOIN m ON q.ticker = m.ticker AND q.date = m.date AND q.total = m.top
GROUP BY q.ticker, q.date
HAVING count(*) >= 2
