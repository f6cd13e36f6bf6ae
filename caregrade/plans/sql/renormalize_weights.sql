-- Distinct flagged rows with the points that their zero pillars forfeit.
-- uses: flag_eligibility, level_rules
SELECT
    f.*,
    coalesce((experience = '0')::INT * experience_points, 0) AS experience_missing,
    coalesce((quality = '0')::INT * quality_points, 0) AS quality_missing,
    coalesce((patient = '0')::INT * patient_points, 0) AS patient_missing,
    coalesce((aoc = 0)::INT * aoc_points, 0) AS aoc_missing,
    coalesce((cost = '0')::INT * cost_points, 0) AS cost_missing,
    list_sum([experience_missing, quality_missing, patient_missing, aoc_missing, cost_missing])::INT
        AS missing_points,
    100 - missing_points AS den
FROM (SELECT DISTINCT * FROM flag_eligibility) f
LEFT JOIN level_rules w ON w.care_level = if(score_flag = 'Score', f.care_level, NULL)
