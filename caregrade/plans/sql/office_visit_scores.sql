-- Each cohort's mean of the provider's best scores; the first cohort that has one decides.
-- uses: visit_candidates
SELECT DISTINCT
    provider_id,
    is_md_do,
    if(fm = 1, list_avg(best_first[:4]), NULL) AS fm_mean,
    if(bh = 1, list_avg(best_first), NULL) AS bh_mean,
    if(peds = 1, list_avg(best_first[:4]), NULL) AS peds_mean,
    if(uncat = 1, list_avg(best_first[:5]), NULL) AS uncat_mean,
    coalesce(fm_mean, bh_mean, peds_mean, uncat_mean) AS score
FROM (SELECT DISTINCT provider_id, is_md_do, bh, fm, peds, uncat FROM visit_candidates)
JOIN (
    SELECT provider_id, list(score ORDER BY score DESC NULLS LAST) AS best_first
    FROM visit_candidates
    GROUP BY ALL
) USING (provider_id)
