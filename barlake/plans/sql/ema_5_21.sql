-- EMA 5 and 21 of close, stepped row by row: the first close seeds, then a*close + (1-a)*previous; first span-1 rows hidden.
WITH RECURSIVE s AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i
  FROM (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
        WHERE close IS NOT NULL AND isfinite(close) AND close > 0)),
e AS (
  SELECT symbol, i, close AS e5, close AS e21 FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i,
         (2.0 / 6) * s.close + (1 - 2.0 / 6) * e.e5,
         (2.0 / 22) * s.close + (1 - 2.0 / 22) * e.e21
  FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1)
SELECT s.symbol, s.ts,
  CASE WHEN s.i >= 4 THEN e.e5 END AS ema_5,
  CASE WHEN s.i >= 20 THEN e.e21 END AS ema_21
FROM s JOIN e ON e.symbol = s.symbol AND e.i = s.i
