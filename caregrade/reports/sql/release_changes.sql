-- Scores that differ between the earlier release and the current one.
-- uses: snapshot_scores, best_scores
SELECT
    provider_id, category_key, payer_group,
    CASE
        WHEN old_score IS NULL THEN 'added'
        WHEN new_score IS NULL THEN 'removed'
        WHEN new_score > old_score THEN 'up'
        ELSE 'down'
    END AS change_type,
    old_score, new_score
FROM (
    SELECT provider_id, category_key, payer_group, max(composite_score) AS old_score
    FROM snapshot_scores
    GROUP BY ALL
)
NATURAL FULL JOIN (SELECT * RENAME (composite_score AS new_score) FROM best_scores)
WHERE (abs(new_score - old_score) < 1e-9) IS NOT TRUE
