-- The current cost per provider, specialty and payer.
SELECT DISTINCT ON (provider_id, specialty_id, payer_group) * EXCLUDE (loaded_at)
FROM cost_scores
WHERE provider_id IS NOT NULL AND specialty_id IS NOT NULL AND payer_group IS NOT NULL
ORDER BY snapshot_date DESC, loaded_at DESC, score DESC NULLS LAST
