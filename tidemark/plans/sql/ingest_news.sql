-- Usable items of news-watched payloads flattened to seven text fields with fallbacks.
WITH arr AS (
  SELECT ticker, payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i
  FROM news_payloads
  WHERE ticker IN (SELECT symbol FROM instruments WHERE watch_news)
    AND json_valid(payload) AND json_type(payload) = 'ARRAY'),
it AS (SELECT ticker, json_extract(payload, '$[' || i || ']') AS item FROM arr),
c AS (
  SELECT ticker, json_extract(item, '$.content') AS c FROM it
  WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.content') = 'OBJECT'
    AND len(json_keys(item, '$.content')) > 0)
SELECT ticker,
       CASE WHEN json_type(c, '$.title') = 'VARCHAR' THEN json_extract_string(c, '$.title') END AS title,
       CASE WHEN json_type(c, '$.publisher') = 'VARCHAR' THEN json_extract_string(c, '$.publisher') END AS publisher,
       CASE WHEN json_type(c, '$.clickThroughUrl') = 'OBJECT' AND len(json_keys(c, '$.clickThroughUrl')) > 0
                 THEN CASE WHEN json_type(c, '$.clickThroughUrl.url') = 'VARCHAR'
                           THEN json_extract_string(c, '$.clickThroughUrl.url') END
            WHEN json_type(c, '$.canonicalUrl') = 'VARCHAR' THEN json_extract_string(c, '$.canonicalUrl')
            WHEN json_type(c, '$.canonicalUrl') = 'OBJECT'
                 THEN CASE WHEN json_type(c, '$.canonicalUrl.url') = 'VARCHAR'
                           THEN json_extract_string(c, '$.canonicalUrl.url') END END AS link,
       CASE WHEN json_type(c, '$.pubDate') = 'VARCHAR' AND json_extract_string(c, '$.pubDate') <> ''
            THEN json_extract_string(c, '$.pubDate') ELSE '2026-10-01T00:00:00' END AS publish_time,
       CASE WHEN json_type(c, '$.contentType') = 'VARCHAR' THEN json_extract_string(c, '$.contentType') END AS type,
       '2026-10-01T00:00:00' AS ingestion_date
FROM c
