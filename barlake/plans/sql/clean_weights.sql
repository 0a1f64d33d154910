-- Stated weights with tiny ones zeroed and the rest rounded half to even to 5 places.
SELECT DISTINCT portfolio_id, symbol,
  CASE WHEN abs(weight) < 1e-4 THEN 0.0 ELSE round_even(weight, 5) END AS weight
FROM portfolio_members WHERE weight IS NOT NULL
