-- First and last five valid bars of each symbol.
WITH b AS (
  SELECT symbol, ts, close FROM (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars) d
  WHERE close IS NOT NULL AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high
),
h AS (SELECT symbol, 'head' AS "end", row_number() OVER (PARTITION BY symbol ORDER BY ts) AS pos, ts, close FROM b),
t AS (SELECT symbol, 'tail' AS "end", row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS pos, ts, close FROM b)
SELECT symbol, "end", CAST(pos AS INTEGER) AS pos, ts, close FROM h WHERE pos <= 5
UNION ALL
SELECT symbol, "end", CAST(pos AS INTEGER) AS pos, ts, close FROM t WHERE pos <= 5
