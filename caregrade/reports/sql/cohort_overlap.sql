-- Providers and their mean office-visit score per combination of cohort flags.
-- uses: provider_cohorts, visit_cohorts
SELECT
    bh, fm, peds, uncat,
    count(*) AS provider_count,
    count(current_score) AS scored_providers,
    avg(current_score) AS mean_score
FROM provider_cohorts
LEFT JOIN visit_cohorts USING (provider_id)
WHERE provider_id IS NOT NULL
GROUP BY ALL
