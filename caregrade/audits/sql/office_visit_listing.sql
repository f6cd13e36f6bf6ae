-- The published office-visit scores.
-- uses: publish_scores
SELECT * FROM publish_scores WHERE category_name = 'OFFICE VISIT'
