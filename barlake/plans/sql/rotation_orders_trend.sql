-- Rotation orders at the open from the previous trend signal; sellers at -1, buyers at +1, or every non-seller on a day with a sale.
WITH RECURSIVE s AS (SELECT symbol, ts, high, low, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i
  FROM (SELECT DISTINCT ON (symbol, ts) symbol, ts, high, low, close FROM daily_bars
        WHERE close IS NOT NULL AND isfinite(close) AND close > 0)),
x AS (SELECT symbol, i,
        greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w) AS tr,
        high - lag(high) OVER w AS up, lag(low) OVER w - low AS dn
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY i)),
y AS (SELECT symbol, i, tr,
        CASE WHEN up > dn AND up > 0 THEN up ELSE 0 END AS pdm,
        CASE WHEN dn > up AND dn > 0 THEN dn ELSE 0 END AS mdm
      FROM x),
sm AS (
  SELECT symbol, 5 AS i, sum(tr) AS st, sum(pdm) AS sp, sum(mdm) AS sn FROM y
  WHERE i BETWEEN 1 AND 5 GROUP BY symbol HAVING count(*) = 5
  UNION ALL
  SELECT y.symbol, y.i, sm.st - sm.st / 5 + y.tr, sm.sp - sm.sp / 5 + y.pdm, sm.sn - sm.sn / 5 + y.mdm
  FROM sm JOIN y ON y.symbol = sm.symbol AND y.i = sm.i + 1),
di AS (SELECT symbol, i, 100 * sp / st AS pdi, 100 * sn / st AS mdi FROM sm),
dx AS (SELECT symbol, i, CASE WHEN pdi + mdi = 0 THEN 0 ELSE 100 * abs(pdi - mdi) / (pdi + mdi) END AS dx FROM di),
ax AS (
  SELECT symbol, 9 AS i, avg(dx) AS adx FROM dx WHERE i BETWEEN 5 AND 9 GROUP BY symbol HAVING count(*) = 5
  UNION ALL
  SELECT dx.symbol, dx.i, (4 * ax.adx + dx.dx) / 5 FROM ax JOIN dx ON dx.symbol = ax.symbol AND dx.i = ax.i + 1),
a AS (SELECT s.symbol, s.ts, s.i, s.close, coalesce(ax.adx, 0) AS adx
      FROM s LEFT JOIN ax ON ax.symbol = s.symbol AND ax.i = s.i),
e7 AS (
  SELECT symbol, i, close AS fast, close AS slow, CAST(0 AS DOUBLE) AS sig FROM s WHERE i = 0
  UNION ALL
  SELECT symbol, i, fast, slow, (2.0 / 5) * (fast - slow) + (1 - 2.0 / 5) * prev_sig
  FROM (SELECT s.symbol, s.i,
               (2.0 / 8) * s.close + (1 - 2.0 / 8) * e7.fast AS fast,
               (2.0 / 22) * s.close + (1 - 2.0 / 22) * e7.slow AS slow,
               e7.sig AS prev_sig
        FROM e7 JOIN s ON s.symbol = e7.symbol AND s.i = e7.i + 1)),
gx AS (SELECT a.symbol, a.ts, a.i, a.close, a.adx, (e7.fast - e7.slow) - e7.sig AS hist
       FROM a JOIN e7 ON e7.symbol = a.symbol AND e7.i = a.i),
gc AS (SELECT *, lag(hist) OVER (PARTITION BY symbol ORDER BY i) AS prev_hist FROM gx),
gs AS (SELECT symbol, ts, i, close,
         CASE WHEN adx > 25 THEN
           CASE WHEN prev_hist < 0 AND hist > 0 THEN 1 WHEN prev_hist > 0 AND hist < 0 THEN -1 ELSE 0 END
         ELSE 0 END AS s3
       FROM gc),
em AS (
  SELECT symbol, i, close AS e5, close AS e21 FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i, (2.0 / 6) * s.close + (1 - 2.0 / 6) * em.e5, (2.0 / 22) * s.close + (1 - 2.0 / 22) * em.e21
  FROM em JOIN s ON s.symbol = em.symbol AND s.i = em.i + 1),
ch AS (SELECT symbol, i, coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY i), 0) AS ch FROM s),
rs AS (
  SELECT symbol, i, greatest(ch, 0) AS g, greatest(-ch, 0) AS l FROM ch WHERE i = 0
  UNION ALL
  SELECT ch.symbol, ch.i, (1.0 / 14) * greatest(ch.ch, 0) + (13.0 / 14) * rs.g,
         (1.0 / 14) * greatest(-ch.ch, 0) + (13.0 / 14) * rs.l
  FROM rs JOIN ch ON ch.symbol = rs.symbol AND ch.i = rs.i + 1),
t AS (SELECT gs.symbol, gs.ts, gs.s3,
        CASE WHEN gs.i < 20 THEN 0 WHEN em.e5 > em.e21 THEN 1 WHEN em.e5 < em.e21 THEN -1 ELSE 0 END AS s1,
        CASE WHEN gs.i < 13 THEN 0 WHEN rs.l = 0 OR 100 - 100 / (1 + rs.g / rs.l) BETWEEN 30 AND 70 THEN 1 ELSE -1 END AS s2
      FROM gs JOIN em ON em.symbol = gs.symbol AND em.i = gs.i JOIN rs ON rs.symbol = gs.symbol AND rs.i = gs.i),
sig AS (SELECT symbol, ts, CASE WHEN s1 = s2 AND s2 = s3 THEN s1 ELSE 0 END AS signal FROM t),
d0 AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars),
bars AS (SELECT symbol, ts, open FROM d0
  WHERE close IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high),
m AS (SELECT DISTINCT portfolio_id, symbol FROM portfolio_members WHERE symbol IN (SELECT symbol FROM bars)),
n AS (SELECT portfolio_id, count(*) AS members FROM m GROUP BY portfolio_id),
present AS (SELECT m.portfolio_id, b.ts, count(*) AS cnt FROM m JOIN bars b ON b.symbol = m.symbol GROUP BY m.portfolio_id, b.ts),
start AS (SELECT pr.portfolio_id, min(pr.ts) AS start FROM present pr JOIN n ON n.portfolio_id = pr.portfolio_id
          WHERE pr.cnt = n.members GROUP BY pr.portfolio_id),
prev AS (SELECT symbol, ts, lag(signal) OVER (PARTITION BY symbol ORDER BY ts) AS ps FROM sig),
o AS (SELECT m.portfolio_id, b.ts, m.symbol, b.open, prev.ps
      FROM m JOIN start st0 ON st0.portfolio_id = m.portfolio_id
      JOIN bars b ON b.symbol = m.symbol AND b.ts > st0.start
      LEFT JOIN prev ON prev.symbol = m.symbol AND prev.ts = b.ts),
ro AS (SELECT *, count(*) FILTER (WHERE ps = -1) OVER (PARTITION BY portfolio_id, ts) AS sells,
              count(*) FILTER (WHERE ps = 1) OVER (PARTITION BY portfolio_id, ts) AS buys FROM o),
orders AS (SELECT portfolio_id, ts, symbol, role, open FROM (
    SELECT *, CASE WHEN ps = -1 THEN 'sell' WHEN ps = 1 THEN 'buy' WHEN sells > 0 THEN 'buy' END AS role FROM ro)
  WHERE role IS NOT NULL)
SELECT * FROM orders
