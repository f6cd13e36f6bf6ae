-- Each row's weighted sum and score.
-- uses: renormalize_weights, level_rules
SELECT
    r.*,
    (0.01 * list_sum([
        experience::DECIMAL(14, 2) * experience_points,
        quality::DECIMAL(14, 2) * quality_points,
        patient::DECIMAL(14, 2) * patient_points,
        aoc::DECIMAL(14, 2) * aoc_points,
        cost::DECIMAL(14, 2) * cost_points
    ]))::DECIMAL(18, 6) AS num,
    num::DOUBLE / nullif(den, 0) AS score
FROM renormalize_weights r
LEFT JOIN level_rules w ON w.care_level = if(score_flag = 'Score', r.care_level, NULL)
