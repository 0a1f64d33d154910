-- Per symbol, the SMA 50/200 reversal orders filled with all cash at a 1% fee, stepped order by order, then liquidated at the last close.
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
fin AS (SELECT symbol, arg_max(cash, k) AS cash, arg_max(units, k) AS units, arg_max(trades, k) AS trades
        FROM st GROUP BY symbol),
lastbar AS (SELECT symbol, arg_max(close, ts) AS close FROM s GROUP BY symbol),
res AS (SELECT lb.symbol, coalesce(fin.cash, 10000) + coalesce(fin.units, 0) * lb.close AS final_capital,
          coalesce(fin.trades, 0) + 1 AS trades
        FROM lastbar lb LEFT JOIN fin ON fin.symbol = lb.symbol)
SELECT symbol, final_capital, 100 * (final_capital - 10000) / 10000 AS return_pct, trades FROM res
