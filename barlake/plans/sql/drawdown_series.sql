-- Cumulative strategy log return, its running peak, drawdown and wealth.
WITH s AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
           WHERE close IS NOT NULL AND isfinite(close) AND close > 0),
m AS (SELECT symbol, ts, close,
  CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS f,
  CASE WHEN count(close) OVER w21 = 21 THEN avg(close) OVER w21 END AS sl
  FROM s
  WINDOW w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w21 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
p AS (SELECT symbol, ts, close, CASE WHEN round(f - sl, 9) > 0 THEN 1 ELSE -1 END AS position
      FROM m WHERE f IS NOT NULL AND sl IS NOT NULL),
r AS (SELECT symbol, ts, lag(position) OVER w * ln(close / lag(close) OVER w) AS strat
      FROM p WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
c AS (SELECT symbol, ts, CASE WHEN strat IS NOT NULL THEN sum(strat) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum FROM r),
k AS (SELECT symbol, ts, cum, max(cum) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM c)
SELECT symbol, ts, cum, peak, peak - cum AS drawdown, exp(cum) AS wealth FROM k
