-- Office-visit scores beside those that counting each category once would give.
-- uses: category_scores, visit_cohorts
SELECT
    provider_id, cohort, count(*) AS category_count, current_score,
    100 * avg(mean) FILTER (place <= places) AS category_score
FROM (
    SELECT
        provider_id,
        avg(score) AS mean,
        row_number() OVER (PARTITION BY provider_id ORDER BY avg(score) DESC) AS place
    FROM category_scores
    WHERE score IS NOT NULL
    GROUP BY provider_id, category_key
)
JOIN visit_cohorts USING (provider_id)
GROUP BY ALL
