-- Running units per account and symbol, cash at a 1% fee and trade count per account.
WITH f AS (SELECT DISTINCT ON (fill_id) * FROM order_fills WHERE units <> 0)
SELECT fill_id, account_id, symbol, ts,
  CAST(sum(units) OVER (PARTITION BY account_id, symbol ORDER BY ts, seq, fill_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS units_held,
  100000 + sum(CASE WHEN units > 0 THEN -units * price * 1.01 ELSE -units * price * 0.99 END)
       OVER (PARTITION BY account_id ORDER BY ts, seq, fill_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cash,
  CAST(count(*) OVER (PARTITION BY account_id ORDER BY ts, seq, fill_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS trades
FROM f
