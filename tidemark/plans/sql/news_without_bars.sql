-- Headlines the signal job cannot judge, with the reason.
WITH bd AS (SELECT DISTINCT trim(ticker) AS t, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS d FROM lake_bars),
bt AS (SELECT DISTINCT t FROM bd)
SELECT n.ticker, n.ts, n.title, n.source,
       CASE WHEN n.ts IS NULL THEN 'no time'
            WHEN trim(n.ticker) IN (SELECT t FROM bt) THEN 'no bars that day'
            ELSE 'unknown ticker' END AS reason
FROM lake_news n
WHERE n.ts IS NULL
   OR NOT EXISTS (SELECT 1 FROM bd WHERE bd.t = trim(n.ticker)
                  AND bd.d = CAST(n.ts AT TIME ZONE 'UTC' AS DATE))
