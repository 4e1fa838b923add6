-- The silver table read back: every vendor bar line parsed by column name, tickers as text.
SELECT ticker,
       CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                               ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts,
       CASE WHEN regexp_full_match(open, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(open AS DOUBLE) END AS open,
       CASE WHEN regexp_full_match(high, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(high AS DOUBLE) END AS high,
       CASE WHEN regexp_full_match(low, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(low AS DOUBLE) END AS low,
       CASE WHEN regexp_full_match(close, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(close AS DOUBLE) END AS close,
       CASE WHEN regexp_full_match(volume, '[+-]?\d+(\.0*)?')
            THEN TRY_CAST(regexp_extract(volume, '^([+-]?\d+)', 1) AS BIGINT) END AS volume,
       batch_id, downloaded_at
FROM vendor_bars
