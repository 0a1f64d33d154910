-- RSI 14 stepped row by row: gains and losses seeded on the first row, smoothed at 1/14; 100 when the loss is 0; first 13 rows NULL.
WITH RECURSIVE s AS (
  SELECT symbol, ts, i, coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY i), 0) AS ch
  FROM (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i
        FROM (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
              WHERE close IS NOT NULL AND isfinite(close) AND close > 0))),
e AS (
  SELECT symbol, i, greatest(ch, 0) AS g, greatest(-ch, 0) AS l FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i,
         (1.0 / 14) * greatest(s.ch, 0) + (13.0 / 14) * e.g,
         (1.0 / 14) * greatest(-s.ch, 0) + (13.0 / 14) * e.l
  FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1)
SELECT s.symbol, s.ts,
  CASE WHEN s.i < 13 THEN NULL WHEN e.l = 0 THEN 100.0 ELSE 100 - 100 / (1 + e.g / e.l) END AS rsi
FROM s JOIN e ON e.symbol = s.symbol AND e.i = s.i
