-- Fixed broad-index position bought with 1,000,000 at the first open.
WITH i AS (SELECT DISTINCT ON (ts) ts, open, close FROM index_levels WHERE index_code = 'IDX-BROAD'),
u AS (SELECT CAST(round_even(1000000 / arg_min(open, ts), 0) AS BIGINT) AS units FROM i WHERE open IS NOT NULL)
SELECT ts, units, units * close AS value FROM i, u
