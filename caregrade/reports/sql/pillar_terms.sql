-- Each category row that has a score, once per pillar, with the pillar's value and points.
-- uses: category_scores, level_rules
SELECT
    provider_id, is_md_do, category_key, category_name, care_level,
    payer_group, cost, num, den, score,
    unnest([1, 2, 3, 4, 5]) AS pillar_order,
    unnest(['experience', 'quality', 'patient', 'aoc', 'cost']) AS pillar,
    unnest([experience, quality, patient, aoc::VARCHAR, cost])::DECIMAL(14, 2) AS amount,
    unnest([experience_points, quality_points, patient_points, aoc_points, cost_points]) AS points,
    unnest([experience_missing, quality_missing, patient_missing, aoc_missing, cost_missing])
        AS missing
FROM category_scores
JOIN level_rules USING (care_level)
WHERE score IS NOT NULL
