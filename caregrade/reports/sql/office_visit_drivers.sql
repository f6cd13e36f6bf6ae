-- The category scores that count towards each office-visit score.
-- uses: category_scores, visit_cohorts
SELECT
    provider_id,
    row_number() OVER (
        PARTITION BY provider_id ORDER BY round(score, 9) DESC, category_key NULLS LAST, payer_group
    )::INT AS place,
    cohort, category_key, payer_group, score
FROM category_scores
JOIN visit_cohorts USING (provider_id)
WHERE score IS NOT NULL
QUALIFY place <= places
