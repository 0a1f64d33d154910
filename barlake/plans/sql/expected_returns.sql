-- Geometric annual return of each member's simple returns within 2015-01-01..2022-12-31.
WITH d AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars),
clean AS (SELECT symbol FROM d
  WHERE close IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high),
m AS (SELECT DISTINCT portfolio_id, symbol FROM portfolio_members WHERE symbol IN (SELECT symbol FROM clean)),
p AS (SELECT symbol, ts, close FROM d WHERE ts BETWEEN DATE '2015-01-01' AND DATE '2022-12-31'),
f AS (SELECT symbol, ts, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM p),
r AS (SELECT symbol, c / lag(c) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM f),
g AS (SELECT symbol, exp(sum(ln(1 + ret))) AS growth, count(ret) AS n FROM r WHERE ret IS NOT NULL GROUP BY symbol)
SELECT m.portfolio_id, m.symbol, pow(g.growth, 252.0 / g.n) - 1 AS mu
FROM m JOIN g ON g.symbol = m.symbol WHERE g.n >= 1
