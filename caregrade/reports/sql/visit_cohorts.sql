-- Each provider with an office-visit score: the deciding cohort and how many scores it counts.
-- uses: office_visit_scores
SELECT DISTINCT
    provider_id,
    100 * score AS current_score,
    CASE
        WHEN fm_mean IS NOT NULL THEN 'fm'
        WHEN bh_mean IS NOT NULL THEN 'bh'
        WHEN peds_mean IS NOT NULL THEN 'peds'
        ELSE 'uncat'
    END AS cohort,
    MAP {'fm': 4, 'bh': 'inf'::DOUBLE, 'peds': 4, 'uncat': 5}[cohort] AS places
FROM office_visit_scores
WHERE score IS NOT NULL
