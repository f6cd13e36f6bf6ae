-- Two spot checks on the earlier release: all rows of some providers, and all high scores.
-- uses: earlier_raw_scores, snapshot_scores
WITH stored AS (
    SELECT 'raw' AS stage, * FROM earlier_raw_scores
    UNION ALL BY NAME
    SELECT 'published' AS stage, * FROM snapshot_scores
)
SELECT 'provider' AS lookup, * FROM stored
WHERE provider_id IN (SELECT provider_id FROM stored WHERE category_key = 461 AND NOT is_md_do)
UNION ALL
SELECT 'high_score', * FROM stored WHERE round(coalesce(score, composite_score / 100), 9) > 0.9
