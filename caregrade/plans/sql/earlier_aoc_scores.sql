-- The aoc rows that the earlier release was made from.
SELECT * FROM aoc_scores WHERE snapshot_date <= DATE '2025-07-01'
