-- Whole shares for 1,000,000 at each member's last 2022 close: floors first, then one more share down the shortfall ranking while it fits.
WITH RECURSIVE d AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars),
clean AS (SELECT symbol FROM d
  WHERE close IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high),
m AS (SELECT DISTINCT portfolio_id, symbol FROM portfolio_members WHERE symbol IN (SELECT symbol FROM clean)),
p AS (SELECT symbol, ts, close FROM d WHERE ts BETWEEN DATE '2015-01-01' AND DATE '2022-12-31'),
f AS (SELECT symbol, ts, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM p),
r AS (SELECT symbol, ts, c / lag(c) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM f),
mu AS (SELECT DISTINCT m.portfolio_id, m.symbol FROM m JOIN r ON r.symbol = m.symbol WHERE r.ret IS NOT NULL),
keep AS (SELECT DISTINCT mu.portfolio_id, r.ts FROM mu JOIN r ON r.symbol = mu.symbol WHERE r.ret IS NOT NULL),
grid AS (SELECT k.portfolio_id, k.ts, mu.symbol, coalesce(r.ret, 0) AS v
         FROM keep k JOIN mu ON mu.portfolio_id = k.portfolio_id
         LEFT JOIN r ON r.symbol = mu.symbol AND r.ts = k.ts),
x AS (SELECT portfolio_id, ts, symbol, v - avg(v) OVER (PARTITION BY portfolio_id, symbol) AS x FROM grid),
np AS (SELECT portfolio_id, count(DISTINCT ts) AS n, count(DISTINCT symbol) AS p FROM x GROUP BY portfolio_id),
s AS (SELECT a.portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b, sum(a.x * b.x) / max(np.n) AS s
      FROM x a JOIN x b ON b.portfolio_id = a.portfolio_id AND b.ts = a.ts
      JOIN np ON np.portfolio_id = a.portfolio_id
      GROUP BY a.portfolio_id, a.symbol, b.symbol),
tr AS (SELECT s.portfolio_id, sum(s.s) FILTER (WHERE symbol_a = symbol_b) / max(np.p) AS mt, sum(s.s * s.s) AS s2
       FROM s JOIN np ON np.portfolio_id = s.portfolio_id GROUP BY s.portfolio_id),
dd AS (SELECT s.portfolio_id, sum(power(s.s - CASE WHEN symbol_a = symbol_b THEN tr.mt ELSE 0 END, 2)) / max(np.p) AS d2
       FROM s JOIN tr ON tr.portfolio_id = s.portfolio_id JOIN np ON np.portfolio_id = s.portfolio_id
       GROUP BY s.portfolio_id),
q AS (SELECT portfolio_id, ts, sum(x * x) AS q FROM x GROUP BY portfolio_id, ts),
bb AS (SELECT q.portfolio_id, (sum(q.q * q.q) / max(np.n) - max(tr.s2)) / (max(np.n) * max(np.p)) AS b2
       FROM q JOIN np ON np.portfolio_id = q.portfolio_id JOIN tr ON tr.portfolio_id = q.portfolio_id
       GROUP BY q.portfolio_id),
sh AS (SELECT tr.portfolio_id, tr.mt, CASE WHEN dd.d2 = 0 THEN 0 ELSE least(bb.b2, dd.d2) / dd.d2 END AS delta
       FROM tr JOIN dd ON dd.portfolio_id = tr.portfolio_id JOIN bb ON bb.portfolio_id = tr.portfolio_id),
cv AS (SELECT s.portfolio_id, s.symbol_a, s.symbol_b,
  252 * ((1 - sh.delta) * s.s + sh.delta * CASE WHEN s.symbol_a = s.symbol_b THEN sh.mt ELSE 0 END) AS cov
  FROM s JOIN sh ON sh.portfolio_id = s.portfolio_id),
g AS (SELECT symbol, exp(sum(ln(1 + ret))) AS growth, count(ret) AS cnt FROM r WHERE ret IS NOT NULL GROUP BY symbol),
er AS (SELECT mu.portfolio_id, mu.symbol, pow(g.growth, 252.0 / g.cnt) - 1 AS mu
       FROM mu JOIN g ON g.symbol = mu.symbol),
sw AS (SELECT DISTINCT pm.portfolio_id, pm.symbol, pm.weight FROM portfolio_members pm
       JOIN er ON er.portfolio_id = pm.portfolio_id AND er.symbol = pm.symbol),
wn AS (SELECT portfolio_id, count(*) AS n, count(weight) AS stated FROM sw GROUP BY portfolio_id),
w AS (SELECT sw.portfolio_id, sw.symbol, CASE WHEN wn.stated = 0 THEN 1.0 / wn.n ELSE sw.weight END AS w
      FROM sw JOIN wn ON wn.portfolio_id = sw.portfolio_id),
lp AS (SELECT d.symbol, arg_max(d.close, d.ts) AS price FROM d
  WHERE d.ts <= DATE '2022-12-31' AND close IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high
  GROUP BY d.symbol),
fl AS (SELECT w.portfolio_id, w.symbol, lp.price, w.w * 1000000 / lp.price AS units,
         CAST(floor(w.w * 1000000 / lp.price) AS BIGINT) AS base
       FROM w JOIN lp ON lp.symbol = w.symbol),
rk AS (SELECT *, row_number() OVER (PARTITION BY portfolio_id
         ORDER BY w_target - base * price DESC, symbol) AS k
       FROM (SELECT *, units * price AS w_target FROM fl)),
walk AS (
  SELECT portfolio_id, CAST(0 AS BIGINT) AS k, CAST(NULL AS VARCHAR) AS symbol, CAST(0 AS BIGINT) AS extra,
         sum(base * price) AS cost FROM fl GROUP BY portfolio_id
  UNION ALL
  SELECT rk.portfolio_id, rk.k, rk.symbol,
         CASE WHEN walk.cost + rk.price <= 1000000 THEN 1 ELSE 0 END,
         walk.cost + CASE WHEN walk.cost + rk.price <= 1000000 THEN rk.price ELSE 0 END
  FROM walk JOIN rk ON rk.portfolio_id = walk.portfolio_id AND rk.k = walk.k + 1),
alloc AS (SELECT rk.portfolio_id, rk.symbol, rk.base + walk.extra AS shares, rk.price
       FROM rk JOIN walk ON walk.portfolio_id = rk.portfolio_id AND walk.k = rk.k),
al AS (SELECT portfolio_id, symbol, shares, price,
         1000000 - sum(shares * price) OVER (PARTITION BY portfolio_id) AS leftover FROM alloc)
SELECT * FROM al
