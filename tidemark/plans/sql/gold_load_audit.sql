-- Landed bars and headlines per ticker: how many there are, how many gold lacks, how many it holds with other values.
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
                   high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) = 1),
n AS (SELECT DISTINCT ticker, title FROM news_items WHERE ticker IS NOT NULL AND title IS NOT NULL),
g AS (SELECT DISTINCT ticker, title, true AS present FROM lake_news)
SELECT 'gold_prices' AS table_name, w.ticker, count(*) AS landed, count(*) FILTER (WHERE b.ts IS NULL) AS missing,
       count(*) FILTER (WHERE b.ts IS NOT NULL AND (w.open IS DISTINCT FROM b.open OR w.high IS DISTINCT FROM b.high
         OR w.low IS DISTINCT FROM b.low OR w.close IS DISTINCT FROM b.close OR w.volume IS DISTINCT FROM b.volume)) AS outdated
FROM w LEFT JOIN lake_bars b ON b.ticker = w.ticker AND b.ts = w.ts GROUP BY w.ticker
UNION ALL
SELECT 'gold_news', n.ticker, count(*), count(*) FILTER (WHERE g.present IS NULL), 0
FROM n LEFT JOIN g ON g.ticker = n.ticker AND g.title = n.title GROUP BY n.ticker
