-- Rows against distinct provider, category and payer keys at three stages.
-- uses: pillar_scores, complete_payers, publish_scores
SELECT *, row_count = key_count AS is_unique
FROM (
    SELECT
        'pillar_scores' AS stage, count(*) AS row_count,
        count(DISTINCT (provider_id, category_key, payer_group)) AS key_count
    FROM pillar_scores
    UNION ALL
    SELECT 'complete_payers', count(*), count(DISTINCT (provider_id, category_key, payer_group))
    FROM complete_payers
    UNION ALL
    SELECT 'publish_scores', count(*), count(DISTINCT (provider_id, category_key, payer_group))
    FROM publish_scores
)
