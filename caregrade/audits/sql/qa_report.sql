-- The standing counts of a release.
-- uses: raw_scores, publish_scores
SELECT metric, NULL::INT AS care_level, total
FROM (
    SELECT
        count(*) AS row_count, count(DISTINCT provider_id) AS provider_count,
        count(DISTINCT category_key) AS category_count
    FROM publish_scores
) UNPIVOT (total FOR metric IN (row_count, provider_count, category_count))
UNION ALL
SELECT 'scores_by_level', care_level, count(*)
FROM raw_scores
WHERE score_flag = 'Score'
GROUP BY ALL
