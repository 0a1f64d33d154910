-- Per grid candidate and bar, the four buffer means: slices [offset, offset + window) of the trailing 30 closes, cut at the buffer's end.
WITH s AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
         list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS buf
  FROM (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
        WHERE close IS NOT NULL AND isfinite(close) AND close > 0))
SELECT g.param_id, s.symbol, s.ts,
  CASE WHEN s.i >= 29 THEN list_avg(list_slice(s.buf, g.short_prev + 1, g.short_prev + g.short)) END AS short_prev,
  CASE WHEN s.i >= 29 THEN list_avg(list_slice(s.buf, g.long_prev + 1, g.long_prev + g.long)) END AS long_prev,
  CASE WHEN s.i >= 29 THEN list_avg(list_slice(s.buf, g.short_curr + 1, g.short_curr + g.short)) END AS short_curr,
  CASE WHEN s.i >= 29 THEN list_avg(list_slice(s.buf, g.long_curr + 1, g.long_curr + g.long)) END AS long_curr
FROM s CROSS JOIN param_grid g
