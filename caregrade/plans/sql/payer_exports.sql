-- Published rows, providers and mean score per payer group.
-- uses: publish_scores
SELECT
    payer_group, count(*) AS row_count, count(DISTINCT provider_id) AS provider_count,
    avg(composite_score) AS mean_score
FROM publish_scores
GROUP BY ALL
