-- Fills once per id, zero-unit rows dropped, side and per-account fill number.
WITH f AS (SELECT DISTINCT ON (fill_id) * FROM order_fills WHERE units <> 0)
SELECT fill_id, account_id, symbol, ts, seq, units, price,
  CASE WHEN units > 0 THEN 'buy' ELSE 'sell' END AS side,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY ts, seq, fill_id) AS BIGINT) AS fill_no
FROM f
