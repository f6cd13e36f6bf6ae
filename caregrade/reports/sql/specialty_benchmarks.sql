-- Each specialty's quartiles of its providers' mean scores.
-- uses: publish_scores
SELECT
    specialty_id,
    count(*) AS provider_count,
    avg(score) AS mean_score,
    quantile_cont(score, 0.25) AS q1_score,
    quantile_cont(score, 0.5) AS median_score,
    quantile_cont(score, 0.75) AS q3_score
FROM (SELECT provider_id, avg(composite_score) AS score FROM publish_scores GROUP BY ALL)
JOIN (SELECT DISTINCT * FROM provider_specialties WHERE specialty_id IS NOT NULL)
    USING (provider_id)
GROUP BY ALL
