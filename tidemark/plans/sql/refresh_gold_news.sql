-- Stored headlines plus, per unseen (ticker, title), the landed line with the earliest ts,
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
