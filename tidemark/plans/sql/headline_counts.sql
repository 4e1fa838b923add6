-- Headlines and distinct non-null sources per trimmed ticker and UTC date.
SELECT trim(ticker) AS ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
       count(*) AS headlines, count(DISTINCT source) AS sources
FROM lake_news WHERE ts IS NOT NULL GROUP BY ALL
