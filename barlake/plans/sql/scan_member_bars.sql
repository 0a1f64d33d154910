-- Member bars for 2019, end exclusive.
WITH s AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars
           WHERE close IS NOT NULL AND isfinite(close) AND close > 0),
m AS (SELECT DISTINCT portfolio_id, symbol FROM portfolio_members)
SELECT m.portfolio_id, s.symbol, s.ts, s.open, s.high, s.low, s.close, s.volume
FROM m JOIN s USING (symbol) WHERE s.ts >= DATE '2019-01-01' AND s.ts < DATE '2020-01-01'
