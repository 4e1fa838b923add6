-- The declared layout of both gold tables: column, type, key position and ordinal.
SELECT table_name, column_name, data_type, CAST(key_position AS INTEGER) AS key_position,
       CAST(ordinal AS INTEGER) AS ordinal
FROM (VALUES
  ('gold_prices', 'ticker', 'string', 1, 1),
  ('gold_prices', 'ts', 'timestamp', 2, 2),
  ('gold_prices', 'open', 'double', NULL, 3),
  ('gold_prices', 'high', 'double', NULL, 4),
  ('gold_prices', 'low', 'double', NULL, 5),
  ('gold_prices', 'close', 'double', NULL, 6),
  ('gold_prices', 'volume', 'bigint', NULL, 7),
  ('gold_news', 'ticker', 'string', 1, 1),
  ('gold_news', 'title', 'string', 2, 2),
  ('gold_news', 'ts', 'timestamp', NULL, 3),
  ('gold_news', 'source', 'string', NULL, 4)
) AS t(table_name, column_name, data_type, key_position, ordinal)
