-- Closes with one column per symbol and one row per date.
PIVOT (SELECT ts, symbol, close FROM (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars)
       WHERE close IS NOT NULL)
ON symbol USING first(close) GROUP BY ts
