-- Stored bars in the 60-day look-back ending 2026-09-15T00:00:00Z.
SELECT ticker, ts, open, high, low, close, volume FROM lake_bars
WHERE ts > TIMESTAMPTZ '2026-09-15 00:00:00+00' - INTERVAL 60 DAY
  AND ts <= TIMESTAMPTZ '2026-09-15 00:00:00+00'
