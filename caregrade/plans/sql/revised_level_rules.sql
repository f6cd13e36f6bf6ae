-- The level rules after level 1 is reweighted to 25, 30, 15, 5 and 25 points.
-- uses: standard_level_rules
SELECT * REPLACE (
    if(care_level = 1, 25, experience_points) AS experience_points,
    if(care_level = 1, 30, quality_points) AS quality_points,
    if(care_level = 1, 15, patient_points) AS patient_points,
    if(care_level = 1, 5, aoc_points) AS aoc_points,
    if(care_level = 1, 25, cost_points) AS cost_points
)
FROM standard_level_rules
