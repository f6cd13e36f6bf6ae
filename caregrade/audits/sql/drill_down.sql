-- The category 461 rows of providers without an MD or DO degree.
-- uses: category_scores
SELECT * FROM category_scores WHERE category_key = 461 AND NOT is_md_do
