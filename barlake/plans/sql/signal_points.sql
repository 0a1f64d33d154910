-- Side and close of every bar from the 21st: long above the 21-bar average, else short.
WITH s AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
           WHERE close IS NOT NULL AND isfinite(close) AND close > 0),
a AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS i,
        avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS fast,
        avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS slow FROM s)
SELECT symbol, ts, CASE WHEN fast > slow THEN 'buy' ELSE 'sell' END AS side, close AS price FROM a WHERE i >= 21
