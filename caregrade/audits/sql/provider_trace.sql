-- The rows, at five stages, of the providers rostered in category 461 without an MD or DO degree.
-- uses: provider_roster, override_level, assemble_pillars, category_scores
-- uses: office_visit_rows, publish_scores
SELECT
    stage, provider_id, is_md_do, specialty_id, specialty_code, category_key, category_name,
    care_level, payer_group, aoc, experience, patient, cost, quality, score_flag, den, score,
    composite_score
FROM (
    SELECT 'roster' AS stage, * FROM override_level
    UNION ALL BY NAME
    SELECT
        'specialty' AS stage, provider_id, is_md_do, specialty_id, category_key, category_name,
        care_level, payer_group, max(aoc) AS aoc, max(experience) AS experience,
        max(patient) AS patient, max(cost) AS cost, max(quality) AS quality
    FROM assemble_pillars
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'category' AS stage, * FROM category_scores
    UNION ALL BY NAME
    SELECT 'office_visit' AS stage, * FROM office_visit_rows
    UNION ALL BY NAME
    SELECT 'published' AS stage, * FROM publish_scores
)
WHERE provider_id IN (
    SELECT provider_id FROM provider_roster WHERE category_key = 461 AND NOT is_md_do
)
