-- The published scores, marked where the provider is in the latest cost extract.
-- uses: publish_scores
SELECT
    *,
    provider_id IN (
        SELECT provider_id FROM cost_scores
        WHERE provider_id IS NOT NULL
            AND snapshot_date = (SELECT max(snapshot_date) FROM cost_scores)
    ) AS refreshed
FROM publish_scores
