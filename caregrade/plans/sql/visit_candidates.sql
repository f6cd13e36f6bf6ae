-- Every scored row with its provider's cohort flags.
-- uses: category_scores, provider_cohorts
SELECT * FROM category_scores LEFT JOIN provider_cohorts USING (provider_id)
WHERE score_flag = 'Score'
