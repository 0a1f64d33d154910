-- Each symbol's open on its first bar on or after 2015-01-02.
SELECT symbol, min(ts) AS ts, arg_min(open, ts) AS open
FROM daily_bars WHERE ts >= DATE '2015-01-02' GROUP BY symbol
