-- Distinct provider and category pairs per payer group.
-- uses: best_scores
SELECT payer_group, count(*) AS provider_categories FROM best_scores GROUP BY ALL
