-- Defensive rotation, buy-and-hold and index position per portfolio: return, CAGR, risk, Sharpe, Sortino, beta and alpha at rf 0.0227.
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
    SELECT *, CASE WHEN ps = -1 THEN 'sell' WHEN ps = 1 THEN 'buy' WHEN sells > 0 AND buys = 0 THEN 'buy' END AS role FROM ro)
  WHERE role IS NOT NULL),
h0 AS (SELECT m.portfolio_id, m.symbol, CAST(round_even(200000.0 / b.open, 0) AS BIGINT) AS units
       FROM m JOIN start st0 ON st0.portfolio_id = m.portfolio_id
       JOIN bars b ON b.symbol = m.symbol AND b.ts = st0.start),
days AS (SELECT portfolio_id, ts, row_number() OVER (PARTITION BY portfolio_id ORDER BY ts) AS k
         FROM (SELECT DISTINCT portfolio_id, ts FROM orders)),
od AS (SELECT o.portfolio_id, o.symbol, o.role, o.open, dy.k FROM orders o
       JOIN days dy ON dy.portfolio_id = o.portfolio_id AND dy.ts = o.ts),
hs AS (
  SELECT portfolio_id, CAST(0 AS BIGINT) AS k, symbol, units, CAST(0 AS DOUBLE) AS cash FROM h0
  UNION ALL
  SELECT portfolio_id, k, symbol,
         CASE WHEN role = 'sell' THEN 0 WHEN role = 'buy' AND cash1 > 0 THEN units + bu ELSE units END,
         cash1 - CASE WHEN cash1 > 0 THEN sum(CASE WHEN role = 'buy' THEN bu * open ELSE 0 END) OVER (PARTITION BY portfolio_id) ELSE 0 END
  FROM (SELECT *, CASE WHEN role = 'buy' AND cash1 > 0 THEN CAST(round_even(cash1 / nb / open, 0) AS BIGINT) ELSE 0 END AS bu
        FROM (SELECT hs.portfolio_id, dy.k, hs.symbol, hs.units, od.role, od.open,
                hs.cash + sum(CASE WHEN od.role = 'sell' THEN hs.units * od.open ELSE 0 END) OVER (PARTITION BY hs.portfolio_id) AS cash1,
                count(*) FILTER (WHERE od.role = 'buy') OVER (PARTITION BY hs.portfolio_id) AS nb
              FROM hs JOIN days dy ON dy.portfolio_id = hs.portfolio_id AND dy.k = hs.k + 1
              LEFT JOIN od ON od.portfolio_id = hs.portfolio_id AND od.symbol = hs.symbol AND od.k = hs.k + 1))),
step AS (SELECT hs.portfolio_id, dy.k, dy.ts, hs.symbol, hs.units, hs.cash, od.role, od.open
         FROM hs JOIN days dy ON dy.portfolio_id = hs.portfolio_id AND dy.k = hs.k + 1
         LEFT JOIN od ON od.portfolio_id = hs.portfolio_id AND od.symbol = hs.symbol AND od.k = dy.k),
s2 AS (SELECT *, cash + sum(CASE WHEN role = 'sell' THEN units * open ELSE 0 END) OVER (PARTITION BY portfolio_id, k) AS cash1,
         count(*) FILTER (WHERE role = 'buy') OVER (PARTITION BY portfolio_id, k) AS nb FROM step),
fills AS (
  SELECT portfolio_id, ts, symbol, -units AS units, open AS price,
         cash + sum(units * open) OVER (PARTITION BY portfolio_id, k ORDER BY symbol
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cash_after
  FROM s2 WHERE role = 'sell' AND units <> 0
  UNION ALL
  SELECT portfolio_id, ts, symbol, bu, open,
         cash1 - sum(bu * open) OVER (PARTITION BY portfolio_id, k ORDER BY symbol
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  FROM (SELECT *, CAST(round_even(cash1 / nb / open, 0) AS BIGINT) AS bu FROM s2 WHERE role = 'buy' AND cash1 > 0)
  WHERE bu <> 0),
hk AS (SELECT hs.portfolio_id, hs.symbol, hs.units, hs.cash, coalesce(dy.ts, st0.start) AS eff
       FROM hs JOIN start st0 ON st0.portfolio_id = hs.portfolio_id
       LEFT JOIN days dy ON dy.portfolio_id = hs.portfolio_id AND dy.k = hs.k),
cl AS (SELECT b.symbol, b.ts, d0.close FROM bars b JOIN d0 ON d0.symbol = b.symbol AND d0.ts = b.ts),
vdays AS (SELECT DISTINCT m.portfolio_id, b.ts FROM m JOIN bars b ON b.symbol = m.symbol
          JOIN start st0 ON st0.portfolio_id = m.portfolio_id WHERE b.ts >= st0.start),
grid AS (SELECT vd.portfolio_id, vd.ts, m.symbol FROM vdays vd JOIN m ON m.portfolio_id = vd.portfolio_id),
gu AS (SELECT g.portfolio_id, g.ts, g.symbol, h.units, h.cash FROM grid g
       ASOF JOIN hk h ON h.portfolio_id = g.portfolio_id AND h.symbol = g.symbol AND g.ts >= h.eff),
gc AS (SELECT gu.*, c.close FROM gu ASOF LEFT JOIN cl c ON c.symbol = gu.symbol AND gu.ts >= c.ts),
vals AS (SELECT portfolio_id, ts, max(cash) AS cash, sum(units * close) AS holdings_value FROM gc GROUP BY portfolio_id, ts),
gp AS (SELECT g.portfolio_id, g.ts, h0.units * c.close AS v FROM grid g
       JOIN h0 ON h0.portfolio_id = g.portfolio_id AND h0.symbol = g.symbol
       ASOF LEFT JOIN cl c ON c.symbol = g.symbol AND g.ts >= c.ts),
passive AS (SELECT portfolio_id, ts, sum(v) AS value FROM gp GROUP BY portfolio_id, ts),
ix AS (SELECT DISTINCT ON (ts) ts, open AS index_open, close AS index_close FROM index_levels WHERE index_code = 'IDX-BROAD'),
capital AS (SELECT portfolio_id, 200000.0 * members AS capital FROM n),
on_dates AS (SELECT v.portfolio_id, v.ts, ix.index_open, ix.index_close FROM vals v JOIN ix ON ix.ts = v.ts),
first_open AS (SELECT portfolio_id, arg_min(index_open, ts) FILTER (WHERE index_open IS NOT NULL) AS fo FROM on_dates GROUP BY portfolio_id),
series AS (
  SELECT portfolio_id, ts, cash + holdings_value AS value, 'strategy' AS series FROM vals
  UNION ALL SELECT portfolio_id, ts, value, 'buy_hold' FROM passive
  UNION ALL SELECT o.portfolio_id, o.ts, round_even(c.capital / f.fo, 0) * o.index_close, 'index'
  FROM on_dates o JOIN capital c ON c.portfolio_id = o.portfolio_id JOIN first_open f ON f.portfolio_id = o.portfolio_id),
rr AS (SELECT *, value / lag(value) OVER (PARTITION BY portfolio_id, series ORDER BY ts) - 1 AS r FROM series),
withix AS (SELECT a.*, b.r AS ir FROM rr a LEFT JOIN rr b ON b.portfolio_id = a.portfolio_id AND b.ts = a.ts AND b.series = 'index'),
agg AS (SELECT w.portfolio_id, w.series, arg_max(w.value, w.ts) AS final_value, max(c.capital) AS capital,
          (max(w.ts) - min(w.ts)) / 365.25 AS years,
          stddev_samp(w.r) * sqrt(252) AS vol, stddev_pop(w.r) FILTER (WHERE w.r < 0) * sqrt(252) AS neg_dev,
          covar_samp(w.r, w.ir) / var_samp(w.ir) AS beta, stddev_samp(w.r) AS daily_vol
        FROM withix w JOIN capital c ON c.portfolio_id = w.portfolio_id GROUP BY w.portfolio_id, w.series),
cg AS (SELECT *, pow(final_value / capital, 1 / years) - 1 AS cagr FROM agg)
SELECT a.portfolio_id, a.series, a.final_value, 100 * (a.final_value - a.capital) / a.capital AS total_return_pct,
  a.cagr, a.vol, (a.cagr - 0.0227) / a.vol AS sharpe, (a.cagr - 0.0227) / a.neg_dev AS sortino, a.beta,
  a.cagr - (0.0227 + a.beta * (i.cagr - 0.0227)) AS alpha
FROM cg a LEFT JOIN cg i ON i.portfolio_id = a.portfolio_id AND i.series = 'index'
