-- Vendor bars of price-watched tickers whose time parses into (as_of - 60 days, as_of], text unchanged.
WITH v AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                 ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM vendor_bars)
SELECT batch_id, ticker, timestamp, open, high, low, close, volume
FROM v
WHERE ticker IN (SELECT symbol FROM instruments WHERE watch_prices)
  AND t > TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 60 DAY
  AND t <= TIMESTAMPTZ '2026-10-01 00:00:00+00'
