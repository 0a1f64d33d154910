-- Risk of the all-cash long/short accounts: each bar's value is the cash after the last order plus its units at the close.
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
st AS (
  SELECT DISTINCT symbol, CAST(0 AS BIGINT) AS k, CAST(10000 AS DOUBLE) AS cash, CAST(0 AS BIGINT) AS units,
         CAST(0 AS BIGINT) AS trades FROM o
  UNION ALL
  SELECT symbol, k,
         CASE WHEN side = 1 THEN cash2 - n * price * 1.01 ELSE cash2 + n * price * 0.99 END,
         side * n, trades + closing + 1
  FROM (SELECT *, CAST(trunc(cash2 / price) AS BIGINT) AS n
        FROM (SELECT o.symbol, o.k, o.side, o.price, st.trades,
                st.cash + CASE WHEN st.units > 0 THEN st.units * o.price * 0.99
                               WHEN st.units < 0 THEN st.units * o.price * 1.01 ELSE 0 END AS cash2,
                CASE WHEN st.units <> 0 THEN 1 ELSE 0 END AS closing
              FROM st JOIN o ON o.symbol = st.symbol AND o.k = st.k + 1))),
state AS (SELECT o.symbol, o.ts, st.cash, st.units FROM st JOIN o ON o.symbol = st.symbol AND o.k = st.k),
v AS (SELECT s.symbol, s.ts, coalesce(state.cash, 10000) + coalesce(state.units, 0) * s.close AS value,
        row_number() OVER (PARTITION BY s.symbol ORDER BY s.ts) AS i
      FROM s ASOF LEFT JOIN state ON state.symbol = s.symbol AND s.ts >= state.ts),
ret AS (SELECT symbol, ts, value / nullif(lag(value) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r FROM v WHERE i > 1),
wl AS (SELECT symbol, ts, r, product(1 + r) OVER (PARTITION BY symbol ORDER BY ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth FROM ret WHERE r IS NOT NULL),
dd AS (SELECT *, wealth / nullif(max(wealth) OVER (PARTITION BY symbol ORDER BY ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS fall FROM wl),
g AS (SELECT symbol, CASE WHEN product(1 + r) >= 0 THEN pow(product(1 + r), 252.0 / count(r)) - 1 END AS annual_return,
        stddev_samp(r) * sqrt(252) AS annual_vol, min(least(fall, 0)) AS max_drawdown FROM dd GROUP BY symbol)
SELECT a.symbol, annual_return, annual_vol, annual_return / nullif(annual_vol, 0) AS sharpe, max_drawdown,
  annual_return / nullif(-max_drawdown, 0) AS calmar
FROM (SELECT DISTINCT symbol FROM s) a LEFT JOIN g ON g.symbol = a.symbol
