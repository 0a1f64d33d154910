-- Count, mean, deviation, min, interpolated quartiles and max per symbol and column.
WITH b AS (
  SELECT * FROM (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars) d
  WHERE close IS NOT NULL AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high
),
l AS (
  SELECT symbol, 'open' AS "column", open AS v FROM b UNION ALL
  SELECT symbol, 'high', high FROM b UNION ALL
  SELECT symbol, 'low', low FROM b UNION ALL
  SELECT symbol, 'close', close FROM b UNION ALL
  SELECT symbol, 'volume', CAST(volume AS DOUBLE) FROM b
)
SELECT symbol, "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY 1, 2
