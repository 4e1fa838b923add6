-- Vendor bar lines whose bar time is not ISO-8601.
SELECT * FROM vendor_bars
WHERE timestamp IS NULL
   OR NOT regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
   OR TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END
               AS TIMESTAMPTZ) IS NULL
