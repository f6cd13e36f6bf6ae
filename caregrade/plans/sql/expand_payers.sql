-- The copies that pillar rows without a payer become.
-- uses: pillar_scores, standard_payers
SELECT * REPLACE (unnest((FROM standard_payers)) AS payer_group)
FROM pillar_scores
WHERE payer_group IS NULL
