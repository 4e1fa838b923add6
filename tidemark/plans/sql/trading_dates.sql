-- Distinct UTC dates with any stored bar.
SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date FROM lake_bars
