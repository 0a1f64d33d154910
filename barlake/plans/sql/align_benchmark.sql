-- Bars with a close joined to the broad index close by date.
WITH b AS (SELECT DISTINCT ON (symbol, ts) symbol, ts, close FROM daily_bars WHERE close IS NOT NULL),
i AS (SELECT DISTINCT ON (ts) ts, close AS index_close FROM index_levels WHERE index_code = 'IDX-BROAD')
SELECT b.symbol, b.ts, b.close, i.index_close FROM b JOIN i USING (ts)
