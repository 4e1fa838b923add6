-- Stored bars upserted with the watched, in-look-back vendor bars of one run.
WITH s AS (
  SELECT ticker, downloaded_at,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                 ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts,
         CASE WHEN regexp_full_match(open, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(open AS DOUBLE) END AS open,
         CASE WHEN regexp_full_match(high, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(high AS DOUBLE) END AS high,
         CASE WHEN regexp_full_match(low, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(low AS DOUBLE) END AS low,
         CASE WHEN regexp_full_match(close, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(close AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match(volume, '[+-]?\d+(\.0*)?')
              THEN TRY_CAST(regexp_extract(volume, '^([+-]?\d+)', 1) AS BIGINT) END AS volume
  FROM vendor_bars
  WHERE ticker IN (SELECT symbol FROM instruments WHERE watch_prices)),
w AS (
  SELECT * FROM s
  WHERE ts > TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 60 DAY AND ts <= TIMESTAMPTZ '2026-10-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY ticker, ts
          ORDER BY downloaded_at DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST,
                   high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) = 1)
SELECT ticker, ts, open, high, low, close, volume FROM w
UNION ALL
SELECT ticker, ts, open, high, low, close, volume FROM lake_bars b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = b.ticker AND w.ts = b.ts)
