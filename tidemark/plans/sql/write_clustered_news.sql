-- Ordered storage changes no value: the stored headlines as they are.
SELECT ticker, ts, title, source FROM lake_news
