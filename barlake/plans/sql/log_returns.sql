-- Log close returns per symbol with NULL closes carried forward.
WITH d AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars),
f AS (SELECT symbol, ts, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM d)
SELECT symbol, ts, ln(c / lag(c) OVER (PARTITION BY symbol ORDER BY ts)) AS log_ret FROM f
