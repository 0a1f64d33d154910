-- Expanding folds per instrument (k = 5): fold f trains on the first n - (5 - f) * m candles and tests on the next m, m = n div 6.
WITH p AS (SELECT payload_id, fetched_at, json_extract_string(body, '$.instrument') AS instrument,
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
cd AS (SELECT instrument, ts FROM r WHERE n = 1),
rn AS (SELECT instrument, ts, row_number() OVER (PARTITION BY instrument ORDER BY ts) AS r FROM cd),
cnt AS (SELECT instrument, count(*) AS n, count(*) // 6 AS m FROM cd GROUP BY instrument),
f AS (SELECT instrument, n, m, unnest(range(5)) AS fold FROM cnt),
parts AS (SELECT instrument, fold, 'train' AS part, 1 AS lo, n - (5 - fold) * m AS hi FROM f
          UNION ALL
          SELECT instrument, fold, 'test', n - (5 - fold) * m + 1, n - (5 - fold) * m + m FROM f)
SELECT p.instrument, CAST(p.fold AS INTEGER) AS fold, p.part, count(rn.r) AS rows, min(rn.ts) AS ts_first, max(rn.ts) AS ts_last
FROM parts p LEFT JOIN rn ON rn.instrument = p.instrument AND rn.r BETWEEN p.lo AND p.hi
GROUP BY p.instrument, p.fold, p.part
