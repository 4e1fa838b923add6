-- Vendor bars delivered more than once with different parsed values.
WITH s AS (
  SELECT ticker, batch_id, downloaded_at,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                 ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts,
         CASE WHEN regexp_full_match(open, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(open AS DOUBLE) END AS open,
         CASE WHEN regexp_full_match(high, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(high AS DOUBLE) END AS high,
         CASE WHEN regexp_full_match(low, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(low AS DOUBLE) END AS low,
         CASE WHEN regexp_full_match(close, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(close AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match(volume, '[+-]?\d+(\.0*)?')
              THEN TRY_CAST(regexp_extract(volume, '^([+-]?\d+)', 1) AS BIGINT) END AS volume
  FROM vendor_bars),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, ts
            ORDER BY downloaded_at DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST,
                     high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rk
  FROM s WHERE ts IS NOT NULL)
SELECT ticker, ts, count(*) AS deliveries, count(DISTINCT (open, high, low, close, volume)) AS versions,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       max(close) FILTER (WHERE rk = 1) AS final_close, max(volume) FILTER (WHERE rk = 1) AS final_volume
FROM r GROUP BY ALL HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
