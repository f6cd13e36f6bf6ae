-- Pillar rows, with those lacking a payer given to every standard payer.
-- uses: pillar_scores, standard_payers
SELECT * REPLACE (
    unnest(if(payer_group IS NULL, (FROM standard_payers), [payer_group])) AS payer_group
)
FROM pillar_scores
