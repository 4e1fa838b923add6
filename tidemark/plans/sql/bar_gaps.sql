-- Empty two-minute slots per ticker and day between its first and last bar.
SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS bars,
       CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 120000000 + 1 - count(*) AS BIGINT) AS missing
FROM lake_bars GROUP BY ALL
