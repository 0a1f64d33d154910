-- Members whose symbol has no bar with a close.
SELECT DISTINCT portfolio_id, symbol FROM portfolio_members m
WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.symbol = m.symbol AND b.close IS NOT NULL)
