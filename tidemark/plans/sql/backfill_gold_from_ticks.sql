-- All stored bars, and the two-minute bars of trade prints where none is stored.
WITH built AS (
WITH p AS (
  SELECT DISTINCT tick_id, ticker, ts, price, qty, venue, conditions
  FROM trade_ticks WHERE price IS NOT NULL)
SELECT ticker, to_timestamp((epoch_us(ts) - epoch_us(ts) % 120000000) // 1000000) AS ts,
       first(price ORDER BY ts, tick_id, price) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, tick_id DESC, price DESC) AS close, CAST(sum(qty) AS BIGINT) AS volume
FROM p GROUP BY 1, 2)
SELECT ticker, ts, open, high, low, close, volume FROM lake_bars
UNION ALL
SELECT ticker, ts, open, high, low, close, volume FROM built
WHERE NOT EXISTS (SELECT 1 FROM lake_bars b WHERE b.ticker = built.ticker AND b.ts = built.ts)
