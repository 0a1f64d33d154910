-- Trailing 5- and 21-row means of close, NULL until the window is full.
WITH s AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
           WHERE close IS NOT NULL AND isfinite(close) AND close > 0)
SELECT symbol, ts, close,
  CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
  CASE WHEN count(close) OVER w21 = 21 THEN avg(close) OVER w21 END AS sma_21
FROM s
WINDOW w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w21 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
