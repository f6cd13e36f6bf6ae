-- Each provider's mean of every pillar's greatest value per scored category.
-- uses: raw_scores
SELECT
    provider_id,
    avg(COLUMNS('^(aoc|experience|patient|cost|quality)$')::DECIMAL(18, 6)) AS '\1_mean'
FROM (
    SELECT
        provider_id, category_key, max(COLUMNS(['aoc', 'experience', 'patient', 'cost', 'quality']))
    FROM raw_scores
    WHERE score_flag = 'Score' AND category_key <> 485
    GROUP BY ALL
)
GROUP BY ALL
