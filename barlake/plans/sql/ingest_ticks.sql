-- Clean ticks: one row per tick id with a finite positive price, ticker normalised.
SELECT DISTINCT ON (tick_id) tick_id, upper(trim(symbol)) AS symbol, ts, price, size, venue, received_at,
       (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lateness_s
FROM ticks
WHERE price IS NOT NULL AND isfinite(price) AND price > 0
