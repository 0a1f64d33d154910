-- Balance, NAV, unrealised P&L and NAV minus balance of polls with an account object.
WITH v AS (SELECT * FROM account_snapshots WHERE body IS NOT NULL AND json_valid(body)
           AND json_type(body, '$.account') = 'OBJECT')
SELECT snapshot_id, account_id, polled_at,
  TRY_CAST(json_extract_string(body, '$.account.balance') AS DOUBLE) AS balance,
  TRY_CAST(json_extract_string(body, '$.account.NAV') AS DOUBLE) AS nav,
  TRY_CAST(json_extract_string(body, '$.account.unrealizedPL') AS DOUBLE) AS unrealized_pl,
  TRY_CAST(json_extract_string(body, '$.account.NAV') AS DOUBLE)
    - TRY_CAST(json_extract_string(body, '$.account.balance') AS DOUBLE) AS nav_minus_balance,
  TRY_CAST(json_extract_string(body, '$.account.openPositionCount') AS INTEGER) AS open_positions
FROM v
