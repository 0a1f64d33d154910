-- Each bar's adjusted close, or the last usable one before it, and its return on the row before.
WITH d AS (SELECT DISTINCT ON (symbol, ts) symbol, ts,
             CASE WHEN isfinite(adj_close) AND adj_close > 0 THEN adj_close END AS a FROM daily_bars),
p AS (SELECT symbol, ts, last_value(a IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price FROM d)
SELECT symbol, ts, price, price / lag(price) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM p
