-- The cost rows that the earlier release was made from.
SELECT * FROM cost_scores WHERE snapshot_date <= DATE '2025-09-01'
