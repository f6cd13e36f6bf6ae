-- Each category score as the sum of its pillars' parts.
-- uses: pillar_terms
SELECT
    provider_id, is_md_do, category_key, category_name, care_level, payer_group, cost,
    sum(amount * points / den) FILTER (pillar = 'experience') AS experience_part,
    sum(amount * points / den) FILTER (pillar = 'quality') AS quality_part,
    sum(amount * points / den) FILTER (pillar = 'patient') AS patient_part,
    sum(amount * points / den) FILTER (pillar = 'aoc') AS aoc_part,
    sum(amount * points / den) FILTER (pillar = 'cost') AS cost_part,
    100 * score AS composite_score,
    first(pillar ORDER BY amount * points DESC, pillar_order) AS top_pillar
FROM pillar_terms
GROUP BY ALL
