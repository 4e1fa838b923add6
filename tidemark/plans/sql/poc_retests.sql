-- Each day's point of control and the first later bar whose range holds it.
WITH b AS (
  SELECT ticker, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, close, volume,
         CASE WHEN isfinite(low) THEN CAST(round(CAST(CAST(low AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS low,
         CASE WHEN isfinite(high) THEN CAST(round(CAST(CAST(high AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS high
  FROM lake_bars),
p AS (
  SELECT ticker, date,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL
              ELSE CAST(round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS level,
         CAST(sum(volume) AS BIGINT) AS total
  FROM b GROUP BY ALL),
poc AS (
  SELECT ticker, date, level FROM p
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY total DESC NULLS LAST, level ASC NULLS LAST) = 1),
retest AS (
  SELECT poc.ticker, poc.date, poc.level, min(b.ts) AS ts
  FROM poc LEFT JOIN b ON b.ticker = poc.ticker AND b.date > poc.date AND b.low <= poc.level AND b.high >= poc.level
  WHERE poc.level IS NOT NULL GROUP BY ALL)
SELECT r.ticker, r.date, r.level AS POC_Price, r.ts AS retest_ts,
       (SELECT count(DISTINCT d.date) FROM b d WHERE d.ticker = r.ticker AND d.date > r.date
        AND (r.ts IS NULL OR d.date <= CAST(r.ts AT TIME ZONE 'UTC' AS DATE))) AS trading_days
FROM retest r
