-- SMA 5/21 crossover against the stock and the broad index, per symbol.
WITH b AS (
  SELECT symbol, ts, close FROM (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars) d
  WHERE close IS NOT NULL AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high
),
i AS (SELECT DISTINCT ON (ts) ts, close AS index_close FROM index_levels WHERE index_code = 'IDX-BROAD'),
j AS (SELECT b.symbol, b.ts, b.close, i.index_close FROM b JOIN i USING (ts)),
m AS (SELECT *,
  CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS f,
  CASE WHEN count(close) OVER w21 = 21 THEN avg(close) OVER w21 END AS sl
  FROM j
  WINDOW w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w21 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
p AS (SELECT symbol, ts, close, index_close, CASE WHEN round(f - sl, 9) > 0 THEN 1 ELSE -1 END AS position
      FROM m WHERE f IS NOT NULL AND sl IS NOT NULL),
r AS (SELECT symbol, ts,
        ln(close / lag(close) OVER w) AS stock,
        ln(index_close / lag(index_close) OVER w) AS idx,
        lag(position) OVER w * ln(close / lag(close) OVER w) AS strat
      FROM p WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
c AS (SELECT *, CASE WHEN strat IS NOT NULL THEN sum(strat) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum FROM r),
d AS (SELECT *, max(cum) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - cum AS dd FROM c),
a AS (SELECT symbol,
  exp(252 * avg(stock)) - 1 AS stock_return, stddev_samp(exp(stock) - 1) * sqrt(252) AS stock_vol,
  exp(252 * avg(strat)) - 1 AS strat_return, stddev_samp(exp(strat) - 1) * sqrt(252) AS strat_vol,
  exp(252 * avg(idx)) - 1 AS index_return, stddev_samp(exp(idx) - 1) * sqrt(252) AS index_vol,
  max(dd) AS max_drawdown,
  covar_samp(strat, idx) / nullif(var_samp(idx), 0) AS beta,
  stddev_samp(strat - idx) AS tracking_error,
  avg(strat - idx) AS active
  FROM d GROUP BY symbol)
SELECT symbol, stock_return, stock_vol, stock_return / nullif(stock_vol, 0) AS stock_sharpe,
  strat_return, strat_vol, strat_return / nullif(strat_vol, 0) AS strat_sharpe,
  index_return, index_vol, index_return / nullif(index_vol, 0) AS index_sharpe,
  max_drawdown, strat_return / nullif(max_drawdown, 0) AS calmar, beta, tracking_error,
  active / nullif(tracking_error, 0) * sqrt(252) AS information_ratio
FROM a
