-- Per instrument, the candidate with the highest per-bar Sharpe, the smaller id on a tie.
WITH RECURSIVE p AS (SELECT payload_id, fetched_at, json_extract_string(body, '$.instrument') AS instrument,
             unnest(from_json(json_extract(body, '$.candles'), '["JSON"]')) AS c
           FROM candle_payloads
           WHERE body IS NOT NULL AND json_valid(body) AND json_type(json_extract(body, '$.candles')) = 'ARRAY'),
k AS (SELECT payload_id, fetched_at, instrument,
        TRY_CAST(json_extract_string(c, '$.time') AS TIMESTAMPTZ) AS ts,
        TRY_CAST(json_extract_string(c, '$.mid.o') AS DOUBLE) AS open,
        TRY_CAST(json_extract_string(c, '$.mid.h') AS DOUBLE) AS high,
        TRY_CAST(json_extract_string(c, '$.mid.l') AS DOUBLE) AS low,
        TRY_CAST(json_extract_string(c, '$.mid.c') AS DOUBLE) AS close,
        TRY_CAST(json_extract_string(c, '$.volume') AS BIGINT) AS volume
      FROM p
      WHERE json_type(json_extract(c, '$.complete')) = 'BOOLEAN' AND json_extract_string(c, '$.complete') = 'true'),
r AS (SELECT *, row_number() OVER (PARTITION BY instrument, ts ORDER BY fetched_at DESC, payload_id DESC) AS n
      FROM k WHERE ts IS NOT NULL),
cd AS (SELECT instrument, ts, close FROM r WHERE n = 1),
s AS (SELECT instrument, ts, close, row_number() OVER w - 1 AS i,
        lag(close) OVER w AS prev_close, close / lag(close) OVER w - 1 AS ret,
        list(close) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS buf
      FROM cd WINDOW w AS (PARTITION BY instrument ORDER BY ts)),
om AS (SELECT g.param_id, s.instrument, s.ts, s.close, s.prev_close, s.ret,
         list_avg(list_slice(s.buf, g.short_prev + 1, g.short_prev + g.short)) AS sp,
         list_avg(list_slice(s.buf, g.long_prev + 1, g.long_prev + g.long)) AS lp,
         list_avg(list_slice(s.buf, g.short_curr + 1, g.short_curr + g.short)) AS sc,
         list_avg(list_slice(s.buf, g.long_curr + 1, g.long_curr + g.long)) AS lc
       FROM s CROSS JOIN param_grid g WHERE s.i >= 29),
ev AS (SELECT *, row_number() OVER (PARTITION BY param_id, instrument ORDER BY ts) AS r
       FROM om WHERE sp IS NOT NULL AND lp IS NOT NULL AND sc IS NOT NULL AND lc IS NOT NULL),
st AS (
  SELECT DISTINCT param_id, instrument, 0 AS r, CAST(NULL AS TIMESTAMPTZ) AS ts, 0 AS signal,
         false AS is_long, false AS is_short, 0 AS position FROM ev
  UNION ALL
  SELECT param_id, instrument, r, ts, signal, is_long, is_short,
         CASE WHEN signal <> 0 THEN signal ELSE position END
  FROM (SELECT param_id, instrument, r, ts, position,
    CASE WHEN up AND NOT l THEN 1 WHEN dn AND NOT s THEN -1 WHEN l AND sc < lc THEN -1 WHEN s AND sc > lc THEN 1 ELSE 0 END AS signal,
    CASE WHEN up AND NOT l THEN true WHEN dn AND NOT s THEN l WHEN l AND sc < lc THEN false ELSE l END AS is_long,
    CASE WHEN up AND NOT l THEN s WHEN dn AND NOT s THEN true WHEN l AND sc < lc THEN s WHEN s AND sc > lc THEN false ELSE s END AS is_short
  FROM (SELECT ev.param_id, ev.instrument, ev.r, ev.ts, ev.sc, ev.lc,
               ev.sp < ev.lp AND ev.sc > ev.lc AS up, ev.sp > ev.lp AND ev.sc < ev.lc AS dn,
               st.is_long AS l, st.is_short AS s, st.position
        FROM st JOIN ev ON ev.param_id = st.param_id AND ev.instrument = st.instrument AND ev.r = st.r + 1))),
sw AS (SELECT ev.param_id, ev.instrument, ev.ts, ev.close, ev.prev_close, st.signal, st.position,
         lag(st.position) OVER (PARTITION BY ev.param_id, ev.instrument ORDER BY ev.ts) * ev.ret AS strat_ret
       FROM ev JOIN st ON st.param_id = ev.param_id AND st.instrument = ev.instrument AND st.r = ev.r),
wd AS (SELECT *, max(wealth) OVER (PARTITION BY param_id, instrument ORDER BY ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
       FROM (SELECT *, product(1 + strat_ret) OVER (PARTITION BY param_id, instrument ORDER BY ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth FROM sw)),
sc AS (SELECT param_id, instrument, product(1 + strat_ret) - 1 AS total_return,
         CASE WHEN stddev_samp(strat_ret) = 0 THEN 0 ELSE avg(strat_ret) / stddev_samp(strat_ret) END AS sharpe,
         max(1 - wealth / peak) AS max_drawdown
       FROM wd GROUP BY param_id, instrument)
SELECT instrument, param_id, sharpe FROM (SELECT *, row_number() OVER (PARTITION BY instrument
  ORDER BY round(sharpe, 12) DESC NULLS LAST, param_id) AS n FROM sc) WHERE n = 1
