-- Every headline paired with every bar of its trimmed ticker on its UTC date.
SELECT trim(n.ticker) AS ticker, CAST(n.ts AT TIME ZONE 'UTC' AS DATE) AS date, n.title,
       n.ts AS news_ts, b.ts AS bar_ts, b.close
FROM lake_news n JOIN lake_bars b
  ON trim(n.ticker) = trim(b.ticker)
 AND CAST(n.ts AT TIME ZONE 'UTC' AS DATE) = CAST(b.ts AT TIME ZONE 'UTC' AS DATE)
WHERE n.ts IS NOT NULL
