-- Complete candles from valid pages, typed, one per instrument and minute from the latest fetch (larger payload id on a tie).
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
      FROM k WHERE ts IS NOT NULL)
SELECT instrument, ts, open, high, low, close, volume FROM r WHERE n = 1
