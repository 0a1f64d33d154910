-- OHLCV bars of 10 seconds per symbol from clean ticks (one row per tick id,
-- finite positive price, ticker trimmed and upper-cased), epoch-aligned in UTC.
WITH clean AS (
  SELECT DISTINCT ON (tick_id) tick_id, upper(trim(symbol)) AS symbol, ts, price, size
  FROM ticks
  WHERE price IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT symbol,
       to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS ts,
       arg_min(price, CAST(epoch_us(ts) AS HUGEINT) * 1000000000 + tick_id) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max(price, CAST(epoch_us(ts) AS HUGEINT) * 1000000000 + tick_id) AS close,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
       CAST(count(*) AS BIGINT) AS trades
FROM clean
GROUP BY 1, 2
