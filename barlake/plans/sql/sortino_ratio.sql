-- Annual log-mean return over the semi-deviation counting every row.
WITH d AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars),
f AS (SELECT symbol, ts, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM d),
r AS (SELECT symbol, ln(c / lag(c) OVER (PARTITION BY symbol ORDER BY ts)) AS l FROM f),
a AS (SELECT symbol, exp(252 * avg(l)) - 1 AS ann, sqrt(252 * sum(pow(least(l, 0), 2)) / count(*)) AS down
      FROM r GROUP BY symbol)
SELECT symbol, ann / nullif(down, 0) AS sortino FROM a
