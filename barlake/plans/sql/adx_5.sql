-- ADX 5 with Wilder sums stepped row by row from row 5 and the ADX average from row 9; 0 before.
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
      FROM s LEFT JOIN ax ON ax.symbol = s.symbol AND ax.i = s.i)
SELECT symbol, ts, adx FROM a
