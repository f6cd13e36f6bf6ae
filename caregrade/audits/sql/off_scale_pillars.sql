-- Pillar values outside their scale that weigh on a score.
-- uses: pillar_terms
SELECT
    provider_id, pillar, amount::DOUBLE AS value,
    count(*) AS row_count, max(100 * score) AS highest_score
FROM pillar_terms
WHERE points > 0 AND amount NOT BETWEEN 0 AND if(pillar = 'quality', 1, 100)
GROUP BY ALL
