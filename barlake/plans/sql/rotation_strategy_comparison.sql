-- Three rotations of each portfolio, filled and valued day by day, and their results.
WITH RECURSIVE d0 AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars),
bars AS (SELECT symbol, ts, open FROM d0
  WHERE close IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high),
m AS (SELECT DISTINCT {'p': portfolio_id, 's': strategy} AS run, symbol FROM portfolio_members, unnest(['defensive', 'trend', 'cash']) AS u(strategy)
      WHERE symbol IN (SELECT symbol FROM bars)),
n AS (SELECT run, count(*) AS members FROM m GROUP BY run),
present AS (SELECT m.run, b.ts, count(*) AS cnt FROM m JOIN bars b ON b.symbol = m.symbol GROUP BY m.run, b.ts),
start AS (SELECT pr.run, min(pr.ts) AS start FROM present pr JOIN n ON n.run = pr.run
          WHERE pr.cnt = n.members GROUP BY pr.run),
orders AS (
  SELECT {'p': portfolio_id, 's': strategy} AS run, ts, symbol, role, open
  FROM (SELECT *, 'defensive' AS strategy FROM {{rotation_orders_defensive}}
        UNION ALL SELECT *, 'trend' FROM {{rotation_orders_trend}}
        UNION ALL SELECT *, 'cash' FROM {{rotation_orders_cash}})),
h0 AS (SELECT m.run, m.symbol, CAST(round_even(200000.0 / b.open, 0) AS BIGINT) AS units
       FROM m JOIN start st0 ON st0.run = m.run
       JOIN bars b ON b.symbol = m.symbol AND b.ts = st0.start),
days AS (SELECT run, ts, row_number() OVER (PARTITION BY run ORDER BY ts) AS k
         FROM (SELECT DISTINCT run, ts FROM orders)),
od AS (SELECT o.run, o.symbol, o.role, o.open, dy.k FROM orders o
       JOIN days dy ON dy.run = o.run AND dy.ts = o.ts),
hs AS (
  SELECT run, CAST(0 AS BIGINT) AS k, symbol, units, CAST(0 AS DOUBLE) AS cash FROM h0
  UNION ALL
  SELECT run, k, symbol,
         CASE WHEN role = 'sell' THEN 0 WHEN role = 'buy' AND cash1 > 0 THEN units + bu ELSE units END,
         cash1 - CASE WHEN cash1 > 0 THEN sum(CASE WHEN role = 'buy' THEN bu * open ELSE 0 END) OVER (PARTITION BY run) ELSE 0 END
  FROM (SELECT *, CASE WHEN role = 'buy' AND cash1 > 0 THEN TRY_CAST(round_even(cash1 / nb / open, 0) AS BIGINT) ELSE 0 END AS bu
        FROM (SELECT hs.run, dy.k, hs.symbol, hs.units, od.role, od.open,
                hs.cash + sum(CASE WHEN od.role = 'sell' THEN hs.units * od.open ELSE 0 END) OVER (PARTITION BY hs.run) AS cash1,
                count(*) FILTER (WHERE od.role = 'buy') OVER (PARTITION BY hs.run) AS nb
              FROM hs JOIN days dy ON dy.run = hs.run AND dy.k = hs.k + 1
              LEFT JOIN od ON od.run = hs.run AND od.symbol = hs.symbol AND od.k = hs.k + 1))),
step AS (SELECT hs.run, dy.k, dy.ts, hs.symbol, hs.units, hs.cash, od.role, od.open
         FROM hs JOIN days dy ON dy.run = hs.run AND dy.k = hs.k + 1
         LEFT JOIN od ON od.run = hs.run AND od.symbol = hs.symbol AND od.k = dy.k),
s2 AS (SELECT *, cash + sum(CASE WHEN role = 'sell' THEN units * open ELSE 0 END) OVER (PARTITION BY run, k) AS cash1,
         count(*) FILTER (WHERE role = 'buy') OVER (PARTITION BY run, k) AS nb FROM step),
fills AS (
  SELECT run, ts, symbol, -units AS units, open AS price,
         cash + sum(units * open) OVER (PARTITION BY run, k ORDER BY symbol
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cash_after
  FROM s2 WHERE role = 'sell' AND units <> 0
  UNION ALL
  SELECT run, ts, symbol, bu, open,
         cash1 - sum(bu * open) OVER (PARTITION BY run, k ORDER BY symbol
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  FROM (SELECT *, TRY_CAST(round_even(cash1 / nb / open, 0) AS BIGINT) AS bu FROM s2 WHERE role = 'buy' AND cash1 > 0)
  WHERE bu <> 0),
hk AS (SELECT hs.run, hs.symbol, hs.units, hs.cash, coalesce(dy.ts, st0.start) AS eff
       FROM hs JOIN start st0 ON st0.run = hs.run
       LEFT JOIN days dy ON dy.run = hs.run AND dy.k = hs.k),
cl AS (SELECT b.symbol, b.ts, d0.close FROM bars b JOIN d0 ON d0.symbol = b.symbol AND d0.ts = b.ts),
vdays AS (SELECT DISTINCT m.run, b.ts FROM m JOIN bars b ON b.symbol = m.symbol
          JOIN start st0 ON st0.run = m.run WHERE b.ts >= st0.start),
grid AS (SELECT vd.run, vd.ts, m.symbol FROM vdays vd JOIN m ON m.run = vd.run),
gu AS (SELECT g.run, g.ts, g.symbol, h.units, h.cash FROM grid g
       ASOF JOIN hk h ON h.run = g.run AND h.symbol = g.symbol AND g.ts >= h.eff),
gc AS (SELECT gu.*, c.close FROM gu ASOF LEFT JOIN cl c ON c.symbol = gu.symbol AND gu.ts >= c.ts),
vals AS (SELECT run, ts, max(cash) AS cash, sum(units * close) AS holdings_value FROM gc GROUP BY run, ts),
v AS (SELECT run, ts, cash + holdings_value AS value,
        (cash + holdings_value) / nullif(lag(cash + holdings_value) OVER w, 0) - 1 AS r,
        (cash + holdings_value) / nullif(max(cash + holdings_value) OVER w, 0) - 1 AS down
      FROM vals WINDOW w AS (PARTITION BY run ORDER BY ts)),
t AS (SELECT v.run, arg_max(value, ts) AS final_value, any_value(members) * 200000.0 AS capital,
        date_diff('day', min(ts), max(ts)) / 365.25 AS years, stddev_samp(r) * sqrt(252) AS vol, min(down) AS max_drawdown
      FROM v JOIN n ON n.run = v.run GROUP BY v.run),
c AS (SELECT *, CASE WHEN years > 0 AND final_value >= 0 THEN pow(final_value / capital, 1 / years) - 1 END AS cagr FROM t)
SELECT c.run.p AS portfolio_id, c.run.s AS strategy, (SELECT count(*) FROM fills f WHERE f.run = c.run) AS fills,
       final_value, 100 * (final_value - capital) / capital AS total_return_pct, cagr, vol,
       (cagr - 0.0227) / nullif(vol, 0) AS sharpe, max_drawdown,
       CAST(row_number() OVER (PARTITION BY c.run.p ORDER BY round(final_value, 2) DESC, c.run.s) AS INTEGER) AS place
FROM c
