-- Bars with a close, repeats collapsed (what the CSV round trip must return).
SELECT DISTINCT ON (symbol, ts) symbol, ts, open, high, low, close, adj_close, volume
FROM daily_bars WHERE close IS NOT NULL
