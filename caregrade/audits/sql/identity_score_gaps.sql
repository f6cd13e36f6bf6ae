-- Clinicians, categories and payers published under several provider ids.
-- uses: publish_scores, provider_identity_groups
SELECT
    group_id, category_key, payer_group,
    count(DISTINCT provider_id) AS provider_count,
    min(composite_score) AS lowest_score,
    max(composite_score) AS highest_score
FROM publish_scores
JOIN provider_identity_groups USING (provider_id)
GROUP BY ALL
HAVING provider_count > 1
