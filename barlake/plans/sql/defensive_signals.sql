-- The stochastic band signal where the MACD cross signal agrees with it, else 0.
WITH RECURSIVE s AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i
  FROM (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
        WHERE close IS NOT NULL AND isfinite(close) AND close > 0)),
e AS (
  SELECT symbol, i, close AS fast, close AS slow, CAST(0 AS DOUBLE) AS sig FROM s WHERE i = 0
  UNION ALL
  SELECT symbol, i, fast, slow, (2.0 / 10) * (fast - slow) + (1 - 2.0 / 10) * prev_sig
  FROM (SELECT s.symbol, s.i,
               (2.0 / 13) * s.close + (1 - 2.0 / 13) * e.fast AS fast,
               (2.0 / 27) * s.close + (1 - 2.0 / 27) * e.slow AS slow,
               e.sig AS prev_sig
        FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1)),
h AS (SELECT s.symbol, s.ts, s.i, s.close, (e.fast - e.slow) - e.sig AS hist
      FROM s JOIN e ON e.symbol = s.symbol AND e.i = s.i),
k AS (SELECT *, CASE WHEN count(close) OVER w = 21 AND max(close) OVER w <> min(close) OVER w
        THEN 100.0 * (close - min(close) OVER w) / (max(close) OVER w - min(close) OVER w) END AS k
      FROM h WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, CASE WHEN count(k) OVER w = 5 THEN avg(k) OVER w END AS d,
        lag(hist) OVER (PARTITION BY symbol ORDER BY ts) AS prev_hist
      FROM k WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
g AS (SELECT symbol, ts,
        CASE WHEN d < 25 THEN 1 WHEN d > 75 THEN -1 ELSE 0 END AS s1,
        CASE WHEN prev_hist < 0 AND hist > 0 THEN 1 WHEN prev_hist > 0 AND hist < 0 THEN -1 ELSE 0 END AS s2
      FROM d),
c AS (SELECT symbol, ts, s1, s2, CASE WHEN s1 = s2 THEN s1 ELSE 0 END AS signal FROM g),
p AS (SELECT *, coalesce(last_value(nullif(signal, 0) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position FROM c)
SELECT symbol, ts, CAST(signal AS INTEGER) AS signal FROM p
