-- The fifty newest stored headlines.
SELECT ticker, ts, title, source FROM lake_news
ORDER BY ts DESC NULLS LAST, ticker COLLATE "binary", title COLLATE "binary" LIMIT 50
