-- Compound and geometric annual return, volatility and Sharpe of simple returns.
WITH d AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars),
f AS (SELECT symbol, ts, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM d),
r AS (SELECT symbol, c / lag(c) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM f),
a AS (SELECT symbol, count(ret) AS n, product(1 + ret) AS g, stddev_samp(ret) * sqrt(252) AS annual_vol
      FROM r GROUP BY symbol)
SELECT symbol, CAST(n AS BIGINT) AS n, g - 1 AS total_return, pow(g, 252.0 / n) - 1 AS annual_return, annual_vol,
       (pow(g, 252.0 / n) - 1) / nullif(annual_vol, 0) AS sharpe
FROM a WHERE n >= 2
