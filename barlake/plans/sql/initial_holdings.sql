-- Opening shares: 200,000 per member at each member's open on the first date all members have a bar.
WITH d AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars),
bars AS (SELECT symbol, ts, open, close FROM d
  WHERE close IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high),
m AS (SELECT DISTINCT portfolio_id, symbol FROM portfolio_members WHERE symbol IN (SELECT symbol FROM bars)),
n AS (SELECT portfolio_id, count(*) AS members FROM m GROUP BY portfolio_id),
present AS (SELECT m.portfolio_id, b.ts, count(*) AS c FROM m JOIN bars b ON b.symbol = m.symbol GROUP BY m.portfolio_id, b.ts),
start AS (SELECT p.portfolio_id, min(p.ts) AS start FROM present p JOIN n ON n.portfolio_id = p.portfolio_id
          WHERE p.c = n.members GROUP BY p.portfolio_id)
SELECT m.portfolio_id, m.symbol, s.start AS ts, b.open,
  CAST(round_even(200000.0 * n.members / n.members / b.open, 0) AS BIGINT) AS shares,
  CAST(round_even(200000.0 * n.members / n.members / b.open, 0) AS BIGINT) * b.open AS cost
FROM m JOIN start s ON s.portfolio_id = m.portfolio_id
JOIN n ON n.portfolio_id = m.portfolio_id
JOIN bars b ON b.symbol = m.symbol AND b.ts = s.start
