-- The 70% value area around each ticker-day's POC: levels join in order of the
-- running minimum of volume outward from the POC (upper side first on ties),
-- while the volume gathered before them is under 70% of the day's total.
WITH lv AS (
  SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
         CASE WHEN close IS NULL OR isnan(close) THEN NULL
              ELSE CAST(round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS price_level,
         coalesce(CAST(sum(volume) AS BIGINT), 0) AS v
  FROM lake_bars GROUP BY ALL),
l AS (SELECT * FROM lv WHERE price_level IS NOT NULL),
d AS (
  SELECT ticker, date, price_level AS POC_Price, v AS poc_volume,
         sum(v) OVER (PARTITION BY ticker, date) AS total_volume
  FROM l
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY v DESC, price_level ASC) = 1),
o AS (
  SELECT l.ticker, l.date, l.price_level, l.v, d.poc_volume, d.total_volume,
         CASE WHEN l.price_level > d.POC_Price THEN 1 ELSE -1 END AS side,
         abs(l.price_level - d.POC_Price) AS dist
  FROM l JOIN d ON l.ticker = d.ticker AND l.date = d.date
  WHERE l.price_level <> d.POC_Price),
p AS (
  SELECT *, min(v) OVER (PARTITION BY ticker, date, side ORDER BY dist
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prio FROM o),
w AS (
  SELECT *, coalesce(sum(v) OVER (PARTITION BY ticker, date ORDER BY prio DESC, side DESC, dist
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM p),
g AS (
  SELECT ticker, date, min(price_level) AS lo, max(price_level) AS hi, sum(v) AS added
  FROM w WHERE poc_volume + before < 0.7 * total_volume GROUP BY ALL)
SELECT d.ticker, d.date, d.POC_Price,
       least(d.POC_Price, coalesce(g.lo, d.POC_Price)) AS value_area_low,
       greatest(d.POC_Price, coalesce(g.hi, d.POC_Price)) AS value_area_high,
       CAST(d.poc_volume + coalesce(g.added, 0) AS BIGINT) AS value_area_volume,
       CAST(d.total_volume AS BIGINT) AS total_volume
FROM d LEFT JOIN g ON g.ticker = d.ticker AND g.date = d.date
