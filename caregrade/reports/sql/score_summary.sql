-- Published scores by every combination of care level, credential and payer.
-- uses: raw_scores
SELECT
    [
        'care_level,is_md_do,payer_group', 'care_level,is_md_do', 'care_level,payer_group',
        'care_level', 'is_md_do,payer_group', 'is_md_do', 'payer_group', 'total'
    ][grouping(care_level, is_md_do, payer_group) + 1] AS grouped_by,
    care_level, is_md_do, payer_group,
    count(*) AS row_count,
    count(DISTINCT provider_id) AS provider_count,
    avg(100 * score) AS mean_score,
    min(100 * score) AS min_score,
    max(100 * score) AS max_score
FROM raw_scores
WHERE score IS NOT NULL
GROUP BY CUBE (care_level, is_md_do, payer_group)
HAVING row_count > 0
