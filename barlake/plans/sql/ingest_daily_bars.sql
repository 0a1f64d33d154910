-- Valid daily bars, repeats collapsed, non-finite adj_close as NULL.
WITH d AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars)
SELECT symbol, ts, open, high, low, close,
       CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close, volume
FROM d
WHERE close IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND open > 0 AND high > 0 AND low > 0 AND close > 0
  AND low <= least(open, close) AND greatest(open, close) <= high
