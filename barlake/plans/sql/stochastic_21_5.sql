-- Stochastic %K over 21 closes and %D as the mean of 5 complete %K values.
WITH s AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
           WHERE close IS NOT NULL AND isfinite(close) AND close > 0),
k AS (
  SELECT symbol, ts, CASE WHEN count(close) OVER w = 21 AND max(close) OVER w <> min(close) OVER w
    THEN 100.0 * (close - min(close) OVER w) / (max(close) OVER w - min(close) OVER w) END AS k
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, k, CASE WHEN count(k) OVER w = 5 THEN avg(k) OVER w END AS d
FROM k WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
