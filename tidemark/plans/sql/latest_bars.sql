-- The ten newest stored bars of every ticker.
SELECT ticker, ts, open, high, low, close, volume,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) AS INTEGER) AS rn
FROM lake_bars
QUALIFY rn <= 10
