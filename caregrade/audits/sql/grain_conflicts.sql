-- Keys with several raw rows. A one-item list makes null count as a value.
-- uses: raw_scores
SELECT
    provider_id, category_key, payer_group,
    count(*) AS row_count,
    count(DISTINCT [is_md_do]) AS credential_count,
    count(DISTINCT [category_name]) AS name_count,
    count(DISTINCT [care_level]) AS level_count,
    count(DISTINCT [cost]) AS cost_count,
    min(score) AS lowest_score,
    max(score) AS highest_score
FROM raw_scores
GROUP BY ALL
HAVING row_count > 1
