-- Train/test label by inclusive date ranges and simple returns within each part.
WITH b AS (
  SELECT symbol, ts, close FROM (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars) d
  WHERE close IS NOT NULL AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high
),
s AS (SELECT *, CASE WHEN ts BETWEEN DATE '2015-01-01' AND DATE '2022-12-31' THEN 'train'
                     WHEN ts BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' THEN 'test' END AS split FROM b)
SELECT symbol, ts, split, close / lag(close) OVER (PARTITION BY symbol, split ORDER BY ts) - 1 AS ret
FROM s WHERE split IS NOT NULL
