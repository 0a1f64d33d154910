-- Rejected daily bars with the first rule each breaks.
WITH d AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars),
r AS (
  SELECT *, CASE
    WHEN close IS NULL THEN 'null_close'
    WHEN NOT (coalesce(isfinite(open) AND open > 0, false) AND coalesce(isfinite(high) AND high > 0, false)
              AND coalesce(isfinite(low) AND low > 0, false) AND coalesce(isfinite(close) AND close > 0, false))
      THEN 'non_positive'
    WHEN low > least(open, close) OR high < greatest(open, close) THEN 'range'
  END AS reason
  FROM d
)
SELECT symbol, ts, reason, open, high, low, close FROM r WHERE reason IS NOT NULL
