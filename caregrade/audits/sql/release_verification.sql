-- What each check of a sound release looks at. None of it fails.
-- uses: revised_raw_scores
SELECT check_name, count(*) AS checked, 0::BIGINT AS failed
FROM (
    SELECT 'arithmetic' AS check_name FROM revised_raw_scores WHERE category_name <> 'OFFICE VISIT'
    UNION ALL
    SELECT 'publication' FROM revised_raw_scores WHERE score IS NOT NULL
    GROUP BY provider_id, category_key, category_name, payer_group
    UNION ALL
    SELECT 'office_visits' FROM revised_raw_scores WHERE score_flag = 'Score'
    GROUP BY provider_id, is_md_do
)
GROUP BY check_name
