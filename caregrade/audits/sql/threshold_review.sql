-- Category rows once for each finding that they meet.
-- uses: category_scores
SELECT *
FROM (
    SELECT
        unnest([
            if(round(score, 9) > 0.90, 'high_score', NULL),
            if(den < 90, 'low_den', NULL),
            if(score_flag = 'Score' AND care_level <> 3 AND cost = '0', 'zero_cost', NULL)
        ]) AS finding,
        provider_id, is_md_do, category_key, category_name, care_level,
        payer_group, cost, den, score
    FROM category_scores
)
WHERE finding IS NOT NULL
