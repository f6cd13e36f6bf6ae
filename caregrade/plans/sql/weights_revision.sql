-- Each scored row before and after level 1 is reweighted to 25, 30, 15, 5 and 25 points.
-- uses: category_scores
SELECT
    provider_id, is_md_do, category_key, category_name, care_level, payer_group, cost,
    score AS old_score,
    if(
        care_level = 1,
        25 * (experience <> '0')::INT + 30 * (quality <> '0')::INT + 15 * (patient <> '0')::INT
            + 5 * (aoc <> 0)::INT + 25 * (cost <> '0')::INT,
        den
    ) AS new_den,
    if(
        care_level = 1,
        (
            25 * experience::DOUBLE + 30 * quality::DOUBLE + 15 * patient::DOUBLE
            + 5 * aoc::DOUBLE + 25 * cost::DOUBLE
        ) / 100 / nullif(new_den, 0),
        score
    ) AS new_score
FROM category_scores
WHERE score_flag = 'Score'
