-- Every cohort that each office-visit provider has a tag in.
-- uses: tag_cohorts
SELECT provider_id, max(COLUMNS(['bh', 'fm', 'peds', 'uncat'])) FROM tag_cohorts GROUP BY ALL
