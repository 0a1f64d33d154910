-- Daily bars of clean ticks by the date in New York.
WITH c AS (SELECT DISTINCT ON (tick_id) tick_id, upper(trim(symbol)) AS symbol, ts, price, size,
             CAST(to_timestamp(epoch_us(ts) / 1000000.0) AT TIME ZONE 'America/New_York' AS DATE) AS trading_date
           FROM ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0)
SELECT symbol, trading_date, arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (ts, tick_id)) AS close, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume, count(*) AS trades
FROM c GROUP BY symbol, trading_date
