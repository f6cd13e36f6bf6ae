-- Pillar rows marked by whether they have a payer.
-- uses: pillar_scores
SELECT if(payer_group IS NULL, 'no_payer', 'has_payer') AS side, * FROM pillar_scores
