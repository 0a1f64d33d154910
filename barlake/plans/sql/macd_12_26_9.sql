-- MACD 12/26/9 stepped row by row: line = EMA12 - EMA26 of close, signal = EMA9 of the line, hist = line - signal.
WITH RECURSIVE s AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i
  FROM (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
        WHERE close IS NOT NULL AND isfinite(close) AND close > 0)),
e AS (
  SELECT symbol, i, close AS fast, close AS slow, CAST(0 AS DOUBLE) AS sig FROM s WHERE i = 0
  UNION ALL
  SELECT symbol, i, fast, slow, (2.0 / 10) * (fast - slow) + (1 - 2.0 / 10) * prev_sig
  FROM (SELECT s.symbol, s.i,
               (2.0 / 13) * s.close + (1 - 2.0 / 13) * e.fast AS fast,
               (2.0 / 27) * s.close + (1 - 2.0 / 27) * e.slow AS slow,
               e.sig AS prev_sig
        FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1))
SELECT s.symbol, s.ts, e.fast - e.slow AS macd, e.sig AS signal, (e.fast - e.slow) - e.sig AS hist
FROM s JOIN e ON e.symbol = s.symbol AND e.i = s.i
