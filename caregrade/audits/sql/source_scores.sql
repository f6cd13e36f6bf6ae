-- The rows of the five pillar sources in one table, with scores as their own text.
SELECT 'experience_scores' AS source_table, * REPLACE (score::VARCHAR AS score)
FROM experience_scores
UNION ALL BY NAME
SELECT
    'cost_scores' AS source_table, provider_id, specialty_id, payer_group, score::VARCHAR AS score
FROM cost_scores
UNION ALL BY NAME
SELECT 'aoc_scores' AS source_table, provider_id, score::VARCHAR AS score FROM aoc_scores
UNION ALL BY NAME
SELECT 'quality_scores' AS source_table, provider_id, score::VARCHAR AS score FROM quality_scores
UNION ALL BY NAME
SELECT 'patient_scores' AS source_table, _c0 AS provider_id, _c7::VARCHAR AS score
FROM patient_scores
