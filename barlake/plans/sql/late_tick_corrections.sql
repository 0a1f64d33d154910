-- Minute bars that have ticks received over five minutes after the minute, with the close published without those.
WITH c AS (SELECT *, date_trunc('minute', ts) AS m, received_at > date_trunc('minute', ts) + INTERVAL 6 MINUTE AS late
           FROM {{ingest_ticks}}),
p AS (SELECT symbol, m, count(*) FILTER (WHERE late) AS late_trades, count(*) FILTER (WHERE NOT late) AS on_time,
        arg_max(price, (ts, tick_id)) FILTER (WHERE NOT late) AS published_close
      FROM c GROUP BY symbol, m)
SELECT b.symbol, b.ts, CASE WHEN on_time = 0 THEN 'added' ELSE 'revised' END AS kind, published_close,
       b.open, b.high, b.low, b.close, b.volume, b.trades, p.late_trades
FROM {{tick_bars_1m}} b JOIN p ON p.symbol = b.symbol AND p.m = b.ts WHERE late_trades > 0
