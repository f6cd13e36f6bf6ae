-- Provider and category pairs with fewer than six pillar rows.
-- uses: pillar_scores
SELECT provider_id, category_key, count(*) AS row_count
FROM pillar_scores
GROUP BY ALL
HAVING row_count < 6
