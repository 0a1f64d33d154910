-- Canonical sector per equity ('Unknown' when missing or unmatched).
SELECT symbol, CASE lower(trim(sector))
  WHEN 'technology' THEN 'Technology' WHEN 'consumer goods' THEN 'Consumer Goods'
  WHEN 'financials' THEN 'Financials' WHEN 'industrials' THEN 'Industrials'
  WHEN 'utilities' THEN 'Utilities' WHEN 'real estate' THEN 'Real Estate'
  WHEN 'health care' THEN 'Health Care' WHEN 'energy' THEN 'Energy'
  ELSE 'Unknown' END AS sector
FROM security_master WHERE asset_class = 'equity'
