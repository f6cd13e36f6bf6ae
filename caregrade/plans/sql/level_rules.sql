-- Per care level: the points of each pillar, and the pillars that must be present.
SELECT *
FROM (
    VALUES
        (1, 20, 35, 15, 10, 20, ['experience', 'quality', 'patient', 'cost']),
        (2, 35, 30, 5, 10, 20, ['experience', 'quality', 'cost']),
        (3, 45, 45, 0, 10, 0, ['experience', 'quality']),
        (4, 60, 0, 25, 0, 15, ['experience', 'patient', 'cost'])
) AS rules (
    care_level, experience_points, quality_points, patient_points, aoc_points, cost_points, required
)
