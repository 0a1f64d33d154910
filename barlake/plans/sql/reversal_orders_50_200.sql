-- Orders at the close where the held SMA 50/200 regime flips; rows before index 200 count as no regime.
WITH s AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
           WHERE close IS NOT NULL AND isfinite(close) AND close > 0),
i AS (SELECT symbol, ts, close,
        row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
        CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS fast,
        CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS slow
      FROM s
      WINDOW w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
             w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)),
r AS (SELECT *, CASE WHEN i < 200 THEN 0 WHEN fast > slow THEN 1 WHEN fast < slow THEN -1 ELSE 0 END AS regime FROM i),
p AS (SELECT *, coalesce(last_value(nullif(regime, 0) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position FROM r),
q AS (SELECT *, lag(position) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM p)
SELECT symbol, ts, CAST(position AS INTEGER) AS side, close AS price FROM q WHERE i >= 1 AND position <> prev
