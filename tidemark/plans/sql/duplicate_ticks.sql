-- Trade prints delivered more than once.
SELECT tick_id, min(ticker) AS ticker, min(ts) AS ts, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (ticker, ts, price, qty, venue, conditions, received_at)) = 1 AS identical
FROM trade_ticks GROUP BY tick_id HAVING count(*) > 1
