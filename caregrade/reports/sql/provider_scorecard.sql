-- One summary row per published provider.
-- uses: publish_scores
SELECT
    provider_id,
    max(composite_score) FILTER (visit) AS office_visit_score,
    count(DISTINCT category_key) FILTER (NOT visit) AS category_count,
    count(DISTINCT payer_group) FILTER (NOT visit) AS payer_count,
    avg(composite_score) FILTER (NOT visit) AS mean_score,
    max(composite_score) FILTER (NOT visit) AS best_score,
    first(category_key ORDER BY round(composite_score, 9) DESC, category_key) FILTER (NOT visit)
        AS best_category_key
FROM (SELECT *, category_name = 'OFFICE VISIT' AS visit FROM publish_scores)
GROUP BY ALL
