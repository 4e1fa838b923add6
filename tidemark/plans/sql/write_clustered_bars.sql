-- Clustered storage changes no value: the stored bars as they are.
SELECT ticker, ts, open, high, low, close, volume FROM lake_bars
