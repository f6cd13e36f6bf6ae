-- The raw rows that have a score, on a scale of 100.
-- uses: raw_scores
SELECT provider_id, category_key, category_name, payer_group, 100 * score AS composite_score
FROM raw_scores
WHERE score IS NOT NULL
