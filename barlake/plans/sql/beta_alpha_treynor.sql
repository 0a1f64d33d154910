-- Beta of each symbol's daily log returns to the broad index's, Jensen alpha (rf 0) and Treynor ratio. Both returns are taken between neighbouring dates on which both have a price.
WITH d AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
           WHERE close IS NOT NULL AND isfinite(close) AND close > 0),
x AS (SELECT DISTINCT ON (ts) ts, close FROM index_levels
      WHERE index_code = 'IDX-BROAD' AND close IS NOT NULL AND isfinite(close) AND close > 0),
j AS (SELECT d.symbol, d.ts, d.close AS stock, x.close AS market FROM d JOIN x ON x.ts = d.ts),
p AS (SELECT symbol, ln(stock / lag(stock) OVER w) AS a, ln(market / lag(market) OVER w) AS b
      FROM j WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
g AS (SELECT symbol, covar_samp(a, b) / nullif(var_samp(b), 0) AS beta,
        exp(252 * avg(a)) - 1 AS ann_stock, exp(252 * avg(b)) - 1 AS ann_index
      FROM p GROUP BY symbol)
SELECT symbol, beta, ann_stock - beta * ann_index AS alpha, ann_stock / nullif(beta, 0) AS treynor
FROM g
