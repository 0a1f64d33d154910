-- Rotation orders at the open from the previous defensive signal (stochastic 14/3 at 20/80); sellers at -1, buyers only at +1.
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
k AS (SELECT *, CASE WHEN count(close) OVER w = 14 AND max(close) OVER w <> min(close) OVER w
        THEN 100.0 * (close - min(close) OVER w) / (max(close) OVER w - min(close) OVER w) END AS k
      FROM h WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, CASE WHEN count(k) OVER w = 3 THEN avg(k) OVER w END AS d,
        lag(hist) OVER (PARTITION BY symbol ORDER BY ts) AS prev_hist
      FROM k WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
g AS (SELECT symbol, ts,
        CASE WHEN d < 20 THEN 1 WHEN d > 80 THEN -1 ELSE 0 END AS s1,
        CASE WHEN prev_hist < 0 AND hist > 0 THEN 1 WHEN prev_hist > 0 AND hist < 0 THEN -1 ELSE 0 END AS s2
      FROM d),
c AS (SELECT symbol, ts, s1, s2, CASE WHEN s1 = s2 THEN s1 ELSE 0 END AS signal FROM g),
p AS (SELECT *, coalesce(last_value(nullif(signal, 0) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position FROM c),
sig AS (SELECT symbol, ts, signal FROM c),
d0 AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars),
bars AS (SELECT symbol, ts, open FROM d0
  WHERE close IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high),
m AS (SELECT DISTINCT portfolio_id, symbol FROM portfolio_members WHERE symbol IN (SELECT symbol FROM bars)),
n AS (SELECT portfolio_id, count(*) AS members FROM m GROUP BY portfolio_id),
present AS (SELECT m.portfolio_id, b.ts, count(*) AS cnt FROM m JOIN bars b ON b.symbol = m.symbol GROUP BY m.portfolio_id, b.ts),
start AS (SELECT pr.portfolio_id, min(pr.ts) AS start FROM present pr JOIN n ON n.portfolio_id = pr.portfolio_id
          WHERE pr.cnt = n.members GROUP BY pr.portfolio_id),
prev AS (SELECT symbol, ts, lag(signal) OVER (PARTITION BY symbol ORDER BY ts) AS ps FROM sig),
o AS (SELECT m.portfolio_id, b.ts, m.symbol, b.open, prev.ps
      FROM m JOIN start st0 ON st0.portfolio_id = m.portfolio_id
      JOIN bars b ON b.symbol = m.symbol AND b.ts > st0.start
      LEFT JOIN prev ON prev.symbol = m.symbol AND prev.ts = b.ts),
ro AS (SELECT *, count(*) FILTER (WHERE ps = -1) OVER (PARTITION BY portfolio_id, ts) AS sells,
              count(*) FILTER (WHERE ps = 1) OVER (PARTITION BY portfolio_id, ts) AS buys FROM o),
orders AS (SELECT portfolio_id, ts, symbol, role, open FROM (
    SELECT *, CASE WHEN ps = -1 THEN 'sell' WHEN ps = 1 THEN 'buy' WHEN false THEN 'buy' END AS role FROM ro)
  WHERE role IS NOT NULL)
SELECT * FROM orders
