-- Daily value of the opening shares, a member without a bar that day valued at its latest earlier close.
WITH d AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars),
bars AS (SELECT symbol, ts, open, close FROM d
  WHERE close IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high),
m AS (SELECT DISTINCT portfolio_id, symbol FROM portfolio_members WHERE symbol IN (SELECT symbol FROM bars)),
n AS (SELECT portfolio_id, count(*) AS members FROM m GROUP BY portfolio_id),
present AS (SELECT m.portfolio_id, b.ts, count(*) AS c FROM m JOIN bars b ON b.symbol = m.symbol GROUP BY m.portfolio_id, b.ts),
start AS (SELECT p.portfolio_id, min(p.ts) AS start FROM present p JOIN n ON n.portfolio_id = p.portfolio_id
          WHERE p.c = n.members GROUP BY p.portfolio_id),
h AS (SELECT m.portfolio_id, m.symbol, CAST(round_even(200000.0 / b.open, 0) AS BIGINT) AS shares
      FROM m JOIN start s ON s.portfolio_id = m.portfolio_id JOIN bars b ON b.symbol = m.symbol AND b.ts = s.start),
days AS (SELECT DISTINCT m.portfolio_id, b.ts FROM m JOIN bars b ON b.symbol = m.symbol
         JOIN start s ON s.portfolio_id = m.portfolio_id WHERE b.ts >= s.start),
px AS (SELECT dd.portfolio_id, dd.ts, h.symbol, h.shares, b.close
       FROM days dd JOIN h ON h.portfolio_id = dd.portfolio_id
       LEFT JOIN bars b ON b.symbol = h.symbol AND b.ts = dd.ts),
ff AS (SELECT portfolio_id, ts, shares * last_value(close IGNORE NULLS) OVER (PARTITION BY portfolio_id, symbol
         ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM px)
SELECT portfolio_id, ts, sum(v) AS value FROM ff GROUP BY portfolio_id, ts
