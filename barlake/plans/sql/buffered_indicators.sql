-- Indicators recomputed on each trailing 30-close buffer: SMA 5/21 now and one bar back, MACD 12/26/9 and RSI 14 restarted on the buffer.
WITH RECURSIVE s AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i
  FROM (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
        WHERE close IS NOT NULL AND isfinite(close) AND close > 0)),
m AS (SELECT symbol, ts, i,
        avg(close) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma_fast,
        avg(close) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS sma_slow
      FROM s),
mm AS (SELECT *, lag(sma_fast) OVER w AS sma_fast_prev, lag(sma_slow) OVER w AS sma_slow_prev
       FROM m WINDOW w AS (PARTITION BY symbol ORDER BY i)),
b AS (
  SELECT s.symbol, s.i + 29 AS j, 0 AS k, s.close AS last_close, s.close AS fast, s.close AS slow,
         CAST(0 AS DOUBLE) AS sig, CAST(0 AS DOUBLE) AS g, CAST(0 AS DOUBLE) AS l,
         CAST(NULL AS DOUBLE) AS line_prev, CAST(NULL AS DOUBLE) AS sig_prev
  FROM s WHERE s.i + 29 <= (SELECT max(i) FROM s t WHERE t.symbol = s.symbol)
  UNION ALL
  SELECT symbol, j, k, last_close, fast, slow, (2.0 / 10) * (fast - slow) + (1 - 2.0 / 10) * sig_old,
         g, l, line_old, sig_old
  FROM (SELECT b.symbol, b.j, b.k + 1 AS k, s.close AS last_close,
          (2.0 / 13) * s.close + (1 - 2.0 / 13) * b.fast AS fast,
          (2.0 / 27) * s.close + (1 - 2.0 / 27) * b.slow AS slow,
          b.sig AS sig_old, b.fast - b.slow AS line_old,
          (1.0 / 14) * greatest(s.close - b.last_close, 0) + (13.0 / 14) * b.g AS g,
          (1.0 / 14) * greatest(b.last_close - s.close, 0) + (13.0 / 14) * b.l AS l
        FROM b JOIN s ON s.symbol = b.symbol AND s.i = b.j - 29 + b.k + 1
        WHERE b.k < 29)),
bi AS (SELECT mm.symbol, mm.ts, mm.sma_fast_prev, mm.sma_fast, mm.sma_slow_prev, mm.sma_slow,
         b.line_prev AS macd_prev, b.fast - b.slow AS macd, b.sig_prev AS signal_prev, b.sig AS signal,
         CASE WHEN b.l = 0 THEN 100.0 ELSE 100 - 100 / (1 + b.g / b.l) END AS rsi
       FROM b JOIN mm ON mm.symbol = b.symbol AND mm.i = b.j WHERE b.k = 29)
SELECT * FROM bi
