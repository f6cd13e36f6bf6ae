-- Providers without a published score, and where they were lost.
-- uses: provider_roster, category_scores, publish_scores
SELECT DISTINCT
    provider_id,
    CASE
        WHEN NOT EXISTS (
            FROM provider_specialties t
            WHERE t.provider_id = p.provider_id AND specialty_id IS NOT NULL
        ) THEN 'no_specialty'
        WHEN NOT EXISTS (FROM provider_roster t WHERE t.provider_id = p.provider_id)
            THEN 'no_category'
        WHEN NOT EXISTS (
            FROM category_scores t WHERE t.provider_id = p.provider_id AND score_flag = 'Score'
        ) THEN 'not_eligible'
        WHEN NOT EXISTS (
            FROM office_visit_providers t WHERE t.provider_id = p.provider_id
        ) THEN 'not_in_office_list'
        ELSE 'null_scores'
    END AS reason
FROM providers p
ANTI JOIN publish_scores USING (provider_id)
WHERE provider_id IS NOT NULL
