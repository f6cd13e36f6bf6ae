-- Each provider's highest published score per category key and payer.
-- uses: publish_scores
SELECT provider_id, category_key, payer_group, max(composite_score) AS composite_score
FROM publish_scores
GROUP BY ALL
