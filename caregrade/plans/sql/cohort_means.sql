-- The mean that each of a scored provider's cohorts would give.
-- uses: office_visit_scores, provider_cohorts
SELECT DISTINCT provider_id, cohort, mean
FROM (
    SELECT
        provider_id,
        unnest(['bh', 'fm', 'peds', 'uncat']) AS cohort,
        unnest([bh, fm, peds, uncat]) AS flag,
        unnest([bh_mean, fm_mean, peds_mean, uncat_mean]) AS mean
    FROM office_visit_scores
    JOIN provider_cohorts USING (provider_id)
)
WHERE flag = 1
