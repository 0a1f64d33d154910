-- Position +1 when SMA 5 is above SMA 21 (difference rounded to 9 places), else -1.
WITH s AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
           WHERE close IS NOT NULL AND isfinite(close) AND close > 0),
m AS (SELECT symbol, ts,
  CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS f,
  CASE WHEN count(close) OVER w21 = 21 THEN avg(close) OVER w21 END AS sl
  FROM s
  WINDOW w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w21 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, CAST(CASE WHEN round(f - sl, 9) > 0 THEN 1 ELSE -1 END AS INTEGER) AS position
FROM m WHERE f IS NOT NULL AND sl IS NOT NULL
