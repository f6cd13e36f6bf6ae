-- Each category's raw rows, and the size and mean of what is published of them.
-- uses: raw_scores
SELECT
    category_key,
    count(*) AS raw_rows,
    count(score) AS published_rows,
    count(DISTINCT provider_id) FILTER (score IS NOT NULL) AS provider_count,
    count(DISTINCT payer_group) FILTER (score IS NOT NULL) AS payer_count,
    avg(100 * score) AS mean_score
FROM raw_scores
GROUP BY ALL
