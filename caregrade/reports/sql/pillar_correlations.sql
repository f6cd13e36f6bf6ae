-- The correlation of each pair of pillars over provider profiles.
-- uses: provider_pillar_profile
WITH means AS (
    SELECT provider_id, replace(pillar, '_mean', '') AS pillar, mean
    FROM provider_pillar_profile
    UNPIVOT (mean FOR pillar IN (aoc_mean, cost_mean, experience_mean, patient_mean, quality_mean))
)
SELECT
    a.pillar AS pillar_a,
    b.pillar AS pillar_b,
    count(*) AS provider_count,
    if(
        count(DISTINCT round(a.mean, 9)) > 1 AND count(DISTINCT round(b.mean, 9)) > 1,
        corr(a.mean, b.mean),
        NULL
    ) AS correlation
FROM means a
JOIN means b ON a.provider_id = b.provider_id AND a.pillar < b.pillar
GROUP BY ALL
