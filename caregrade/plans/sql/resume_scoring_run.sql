-- The size of each stored stage after a run that was stopped behind the first one.
-- uses: category_scores, raw_scores, publish_scores
SELECT
    'category_scores' AS stage, count(*) AS row_count,
    count(DISTINCT provider_id) AS provider_count, sum(score) AS score_sum, true AS reused
FROM category_scores
UNION ALL
SELECT 'raw_scores', count(*), count(DISTINCT provider_id), sum(score), false FROM raw_scores
UNION ALL
SELECT 'publish_scores', count(*), count(DISTINCT provider_id), sum(composite_score), false
FROM publish_scores
