-- The five newest UTC dates with stored bars.
SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date FROM lake_bars ORDER BY date DESC LIMIT 5
