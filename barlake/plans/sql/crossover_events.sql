-- Long/short flags and signals per grid candidate and symbol, stepped bar by bar over the bars that have all four buffer means.
WITH RECURSIVE s AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
         list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS buf
  FROM (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars
        WHERE close IS NOT NULL AND isfinite(close) AND close > 0)),
om AS (SELECT g.param_id, s.symbol, s.ts,
  CASE WHEN s.i >= 29 THEN list_avg(list_slice(s.buf, g.short_prev + 1, g.short_prev + g.short)) END AS short_prev,
  CASE WHEN s.i >= 29 THEN list_avg(list_slice(s.buf, g.long_prev + 1, g.long_prev + g.long)) END AS long_prev,
  CASE WHEN s.i >= 29 THEN list_avg(list_slice(s.buf, g.short_curr + 1, g.short_curr + g.short)) END AS short_curr,
  CASE WHEN s.i >= 29 THEN list_avg(list_slice(s.buf, g.long_curr + 1, g.long_curr + g.long)) END AS long_curr
FROM s CROSS JOIN param_grid g),
ev AS (SELECT param_id, symbol, ts, short_prev AS sp, long_prev AS lp, short_curr AS sc, long_curr AS lc,
         row_number() OVER (PARTITION BY param_id, symbol ORDER BY ts) AS r
       FROM om WHERE short_prev IS NOT NULL AND long_prev IS NOT NULL AND short_curr IS NOT NULL AND long_curr IS NOT NULL),
st AS (
  SELECT DISTINCT param_id, symbol, 0 AS r, CAST(NULL AS DATE) AS ts, 0 AS signal, false AS is_long, false AS is_short FROM ev
  UNION ALL
  SELECT param_id, symbol, r, ts,
    CASE WHEN up AND NOT l THEN 1 WHEN dn AND NOT s THEN -1 WHEN l AND sc < lc THEN -1 WHEN s AND sc > lc THEN 1 ELSE 0 END,
    CASE WHEN up AND NOT l THEN true WHEN dn AND NOT s THEN l WHEN l AND sc < lc THEN false ELSE l END,
    CASE WHEN up AND NOT l THEN s WHEN dn AND NOT s THEN true WHEN l AND sc < lc THEN s WHEN s AND sc > lc THEN false ELSE s END
  FROM (SELECT ev.param_id, ev.symbol, ev.r, ev.ts, ev.sc, ev.lc,
               ev.sp < ev.lp AND ev.sc > ev.lc AS up, ev.sp > ev.lp AND ev.sc < ev.lc AS dn,
               st.is_long AS l, st.is_short AS s
        FROM st JOIN ev ON ev.param_id = st.param_id AND ev.symbol = st.symbol AND ev.r = st.r + 1))
SELECT param_id, symbol, ts, CAST(signal AS INTEGER) AS signal, is_long, is_short FROM st WHERE r > 0
