-- Trades that are back at zero units. Fills that cross zero are cut there; a trade ends with the part that leaves zero units.
WITH f AS (SELECT DISTINCT ON (fill_id) * FROM order_fills WHERE units <> 0),
h AS (SELECT *, sum(units) OVER (PARTITION BY account_id, symbol ORDER BY ts, seq, fill_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held FROM f),
parts AS (
  SELECT account_id, symbol, ts, seq, fill_id, 0 AS part, price,
         CASE WHEN (held - units) * held < 0 THEN units - held ELSE units END AS units,
         CASE WHEN (held - units) * held < 0 THEN 0 ELSE held END AS after FROM h
  UNION ALL
  SELECT account_id, symbol, ts, seq, fill_id, 1, price, held, held FROM h WHERE (held - units) * held < 0),
n AS (SELECT *, 1 + coalesce(sum(CASE WHEN after = 0 THEN 1 ELSE 0 END)
                OVER (PARTITION BY account_id, symbol ORDER BY ts, seq, fill_id, part
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS trade_no FROM parts)
SELECT account_id, symbol, CAST(trade_no AS BIGINT) AS trade_no,
  CASE WHEN arg_min(units, (ts, seq, fill_id, part)) > 0 THEN 'long' ELSE 'short' END AS side,
  CAST(sum(abs(units)) / 2 AS BIGINT) AS units, min(ts) AS opened_at, max(ts) AS closed_at,
  sum(CASE WHEN units > 0 THEN -units * price * 1.01 ELSE -units * price * 0.99 END) AS pnl
FROM n GROUP BY account_id, symbol, trade_no HAVING sum(units) = 0
