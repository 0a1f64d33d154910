-- Stated (or equal) weight per portfolio and canonical sector.
WITH m AS (SELECT DISTINCT portfolio_id, symbol, weight FROM portfolio_members),
n AS (SELECT portfolio_id, count(*) AS k, count(weight) AS stated FROM m GROUP BY 1),
w AS (SELECT m.portfolio_id, m.symbol, CASE WHEN n.stated = 0 THEN 1.0 / n.k ELSE m.weight END AS weight
      FROM m JOIN n USING (portfolio_id)),
s AS (SELECT symbol, CASE lower(trim(sector))
  WHEN 'technology' THEN 'Technology' WHEN 'consumer goods' THEN 'Consumer Goods'
  WHEN 'financials' THEN 'Financials' WHEN 'industrials' THEN 'Industrials'
  WHEN 'utilities' THEN 'Utilities' WHEN 'real estate' THEN 'Real Estate'
  WHEN 'health care' THEN 'Health Care' WHEN 'energy' THEN 'Energy'
  ELSE 'Unknown' END AS sector FROM security_master WHERE asset_class = 'equity')
SELECT w.portfolio_id, coalesce(s.sector, 'Unknown') AS sector, sum(w.weight) AS weight
FROM w LEFT JOIN s USING (symbol) GROUP BY 1, 2
