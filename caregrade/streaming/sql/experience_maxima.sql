-- The greatest experience score as text, and the row count, per provider and category.
SELECT
    provider_id, category_key, category_name, max(score::VARCHAR) AS experience,
    count(*) AS row_count
FROM experience_scores
WHERE provider_id IS NOT NULL AND category_key IS NOT NULL AND category_name IS NOT NULL
GROUP BY ALL
