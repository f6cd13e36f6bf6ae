-- The ten best providers of each category and payer.
-- uses: best_scores
SELECT
    category_key,
    payer_group,
    row_number() OVER (
        PARTITION BY category_key, payer_group ORDER BY round(composite_score, 9) DESC, provider_id
    )::INT AS place,
    provider_id,
    composite_score
FROM best_scores
QUALIFY place <= 10
