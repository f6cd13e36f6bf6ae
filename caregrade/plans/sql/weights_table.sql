-- The first weights, and how many categories each row governs.
-- uses: level_rules
SELECT
    care_level,
    (experience_points * 0.01)::DECIMAL(3, 2) AS experience_weight,
    (quality_points * 0.01)::DECIMAL(3, 2) AS quality_weight,
    (patient_points * 0.01)::DECIMAL(3, 2) AS patient_weight,
    (aoc_points * 0.01)::DECIMAL(3, 2) AS aoc_weight,
    (cost_points * 0.01)::DECIMAL(3, 2) AS cost_weight,
    true AS active,
    DATE '2026-03-01' AS as_of,
    count(DISTINCT category_key) AS category_count
FROM level_rules
LEFT JOIN category_levels USING (care_level)
GROUP BY ALL
