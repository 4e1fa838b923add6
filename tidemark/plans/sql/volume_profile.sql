-- Volume per ticker, UTC date and 0.1 price level (close rounded half-up on its shortest text).
SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
       CASE WHEN close IS NULL OR isnan(close) THEN NULL
            ELSE CAST(round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS price_level,
       CAST(sum(volume) AS BIGINT) AS total_volume_at_level
FROM lake_bars
GROUP BY ALL
