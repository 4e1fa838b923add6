-- One daily bar per ticker and UTC date from the stored two-minute bars.
SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
       first(open ORDER BY ts) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       first(close ORDER BY ts DESC) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM lake_bars GROUP BY ALL
