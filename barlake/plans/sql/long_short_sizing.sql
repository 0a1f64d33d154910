-- The long/short accounts with 100 shares, or the whole shares that 5,000 buys, per order, stepped order by order.
WITH RECURSIVE s AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
           WHERE close IS NOT NULL AND isfinite(close) AND close > 0),
i AS (SELECT symbol, ts, close,
        row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
        CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS fast,
        CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS slow
      FROM s
      WINDOW w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
             w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)),
r AS (SELECT *, CASE WHEN i < 200 THEN 0 WHEN fast > slow THEN 1 WHEN fast < slow THEN -1 ELSE 0 END AS regime FROM i),
p AS (SELECT *, coalesce(last_value(nullif(regime, 0) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position FROM r),
q AS (SELECT *, lag(position) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM p),
o AS (SELECT symbol, ts, position AS side, close AS price,
        row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k
      FROM q WHERE i >= 1 AND position <> prev),
z AS (SELECT o.*, sizing, CASE sizing WHEN 'units' THEN 100 ELSE trunc(5000 / price) END AS n
      FROM o, (VALUES ('units'), ('amount')) AS v(sizing)),
st AS (
  SELECT DISTINCT symbol, sizing, CAST(0 AS BIGINT) AS k, CAST(10000 AS DOUBLE) AS cash, CAST(0 AS DOUBLE) AS units,
         CAST(0 AS BIGINT) AS trades FROM z
  UNION ALL
  SELECT z.symbol, z.sizing, z.k,
         st.cash + st.units * z.price - abs(st.units) * z.price * 0.01 - z.side * z.n * z.price - z.n * z.price * 0.01,
         CAST(z.side * z.n AS DOUBLE), st.trades + CASE WHEN st.k = 0 THEN 1 ELSE 2 END
  FROM st JOIN z ON z.symbol = st.symbol AND z.sizing = st.sizing AND z.k = st.k + 1),
fin AS (SELECT symbol, sizing, arg_max(cash, k) AS cash, arg_max(units, k) AS units, arg_max(trades, k) AS trades
        FROM st GROUP BY symbol, sizing),
lastbar AS (SELECT symbol, arg_max(close, ts) AS close FROM s GROUP BY symbol),
res AS (SELECT lb.symbol, v.sizing, coalesce(fin.cash, 10000) + coalesce(fin.units, 0) * lb.close AS final_capital,
          CAST(coalesce(fin.trades, 0) + 1 AS BIGINT) AS trades
        FROM lastbar lb CROSS JOIN (VALUES ('units'), ('amount')) AS v(sizing)
        LEFT JOIN fin ON fin.symbol = lb.symbol AND fin.sizing = v.sizing)
SELECT symbol, sizing, final_capital, 100 * (final_capital - 10000) / 10000 AS return_pct, trades FROM res
