-- Each signal held until the next one that is not 0, and what the bars after it returned.
WITH s AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
           WHERE close IS NOT NULL AND isfinite(close) AND close > 0),
g AS (SELECT symbol, ts, 'sma' AS strategy, position AS signal FROM {{sma_position_5_21}}
      UNION ALL SELECT symbol, ts, 'ema', signal FROM {{ema_regime_signal}}
      UNION ALL SELECT symbol, ts, 'macd', signal FROM {{macd_cross_signal}}
      UNION ALL SELECT symbol, ts, 'stochastic', signal FROM {{stochastic_signal_25_75}}
      UNION ALL SELECT symbol, ts, 'rsi', signal FROM {{rsi_band_signal}}
      UNION ALL SELECT symbol, ts, 'adx', signal FROM {{adx_gated_cross}}
      UNION ALL SELECT symbol, ts, 'defensive', signal FROM {{defensive_signals}}
      UNION ALL SELECT symbol, ts, 'trend', signal FROM {{trend_signals}}
      UNION ALL SELECT symbol, ts, 'hold', 1 FROM s),
a AS (SELECT s.symbol, s.ts, n.strategy, s.close, g.signal
      FROM s CROSS JOIN (SELECT DISTINCT strategy FROM g) n
      LEFT JOIN g ON g.symbol = s.symbol AND g.ts = s.ts AND g.strategy = n.strategy),
h AS (SELECT *, coalesce(last_value(nullif(signal, 0) IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS held,
        close / lag(close) OVER w - 1 AS ret
      FROM a WINDOW w AS (PARTITION BY symbol, strategy ORDER BY ts)),
b AS (SELECT *, lag(held) OVER (PARTITION BY symbol, strategy ORDER BY ts) AS before FROM h),
r AS (SELECT *, product(1 + before * ret) OVER (PARTITION BY symbol, strategy ORDER BY ts) AS wealth FROM b),
p AS (SELECT *, max(wealth) OVER (PARTITION BY symbol, strategy ORDER BY ts) AS peak FROM r),
t AS (SELECT symbol, strategy, product(1 + before * ret) - 1 AS total_return,
        CASE WHEN stddev_samp(before * ret) = 0 THEN 0 ELSE avg(before * ret) / stddev_samp(before * ret) END AS sharpe,
        max(1 - wealth / peak) AS max_drawdown, count(*) FILTER (WHERE held <> coalesce(before, 0)) AS changes
      FROM p GROUP BY symbol, strategy HAVING count(*) >= 3)
SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(total_return, 9) DESC, strategy) AS INTEGER) AS place FROM t
