-- Row counts the lake holds after one refresh: gold prices and gold news as their
-- loads state them, one silver row per vendor line, and the lines without a bar time.
SELECT 'gold_prices' AS table_name, count(*) AS rows FROM (
-- then the greatest (volume, close, high, low, open); stored rows survive where no key arrived.
WITH s AS (
  SELECT ticker, downloaded_at,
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
w AS (
  SELECT * FROM s WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, ts
          ORDER BY downloaded_at DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST,
                   high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) = 1)
SELECT ticker, ts, open, high, low, close, volume FROM w
UNION ALL
SELECT ticker, ts, open, high, low, close, volume FROM lake_bars b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = b.ticker AND w.ts = b.ts)
) AS gp
UNION ALL
SELECT 'gold_news', count(*) FROM (
-- then the smallest source, nulls last.
WITH inc AS (
  SELECT ticker, title, publisher AS source,
         CASE WHEN regexp_full_match(publish_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(publish_time, '(Z|[+-]\d{2}:\d{2})$') THEN publish_time
                                 ELSE publish_time || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM news_items WHERE ticker IS NOT NULL AND title IS NOT NULL),
w AS (
  SELECT * FROM inc
  QUALIFY row_number() OVER (PARTITION BY ticker, title
          ORDER BY ts ASC NULLS LAST, source COLLATE "binary" ASC NULLS LAST) = 1)
SELECT ticker, ts, title, source FROM lake_news
UNION ALL
SELECT ticker, ts, title, source FROM w
WHERE NOT EXISTS (SELECT 1 FROM lake_news n WHERE n.ticker = w.ticker AND n.title = w.title)
) AS gn
UNION ALL
SELECT 'silver_prices', count(*) FROM vendor_bars
UNION ALL
SELECT 'price_rejects', count(*) FROM (
SELECT * FROM vendor_bars
WHERE timestamp IS NULL
   OR NOT regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
   OR TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END
               AS TIMESTAMPTZ) IS NULL
) AS pr
