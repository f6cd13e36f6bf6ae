-- The latest statement of each cost; a null specialty or payer is a key like any other.
SELECT DISTINCT ON (provider_id, specialty_id, payer_group) *
FROM cost_scores
ORDER BY snapshot_date DESC, loaded_at DESC, score DESC NULLS LAST
