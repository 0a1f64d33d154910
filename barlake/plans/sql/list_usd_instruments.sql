-- Symbols containing USD, ranked in binary order.
SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS rank
FROM (SELECT DISTINCT symbol FROM security_master WHERE contains(symbol, 'USD'))
