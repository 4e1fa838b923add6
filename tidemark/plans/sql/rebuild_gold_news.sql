-- Each headline as its earliest fetch delivered it; without a publication time, that of the fetch.
WITH arr AS (
  SELECT ticker, payload, fetched_at, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i
  FROM news_payloads
  WHERE ticker IN (SELECT symbol FROM instruments WHERE watch_news)
    AND json_valid(payload) AND json_type(payload) = 'ARRAY'),
it AS (SELECT ticker, fetched_at, json_extract(payload, '$[' || i || ']') AS item FROM arr),
c AS (
  SELECT ticker, fetched_at, json_extract(item, '$.content') AS c FROM it
  WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.content') = 'OBJECT'
    AND len(json_keys(item, '$.content')) > 0),
f AS (
  SELECT ticker, fetched_at,
         CASE WHEN json_type(c, '$.title') = 'VARCHAR' THEN json_extract_string(c, '$.title') END AS title,
         CASE WHEN json_type(c, '$.publisher') = 'VARCHAR' THEN json_extract_string(c, '$.publisher') END AS source,
         CASE WHEN json_type(c, '$.pubDate') = 'VARCHAR' THEN nullif(json_extract_string(c, '$.pubDate'), '') END AS told
  FROM c),
p AS (
  SELECT ticker, title, source, fetched_at, CASE WHEN told IS NULL THEN fetched_at ELSE CASE WHEN regexp_full_match(told, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(told, '(Z|[+-]\d{2}:\d{2})$') THEN told
                                 ELSE told || 'Z' END AS TIMESTAMPTZ) END END AS ts
  FROM f WHERE title IS NOT NULL)
SELECT ticker, ts, title, source FROM p
QUALIFY row_number() OVER (PARTITION BY ticker, title
        ORDER BY fetched_at, ts ASC NULLS LAST, source COLLATE "binary" ASC NULLS LAST) = 1
