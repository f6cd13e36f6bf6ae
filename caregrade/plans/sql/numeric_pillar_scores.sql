-- Each pillar's numerically greatest value. Every zero is spelled '0', so that the text tests
-- of the later steps agree with numeric ones.
-- uses: provider_roster, load_patient_extract
SELECT
    r.provider_id, is_md_do, r.category_key, r.category_name, care_level,
    nullif(r.payer_group, '') AS payer_group,
    coalesce(max(a.best), 0)::DECIMAL(18, 6) AS aoc,
    max(e.score)::VARCHAR AS experience,
    max(p.patient::INT)::VARCHAR AS patient,
    max(c.best)::VARCHAR AS cost,
    if(max(q.score) = 0, '0', max(q.score)::VARCHAR) AS quality
FROM provider_roster r
NATURAL LEFT JOIN experience_scores e
LEFT JOIN (
    SELECT provider_id, specialty_id, payer_group, max(score) AS best FROM cost_scores GROUP BY ALL
) c USING (provider_id, specialty_id, payer_group)
LEFT JOIN (
    SELECT provider_id, max(coalesce(round(score, 2), 0)) AS best FROM aoc_scores GROUP BY ALL
) a USING (provider_id)
LEFT JOIN load_patient_extract p USING (provider_id)
LEFT JOIN quality_scores q USING (provider_id)
GROUP BY ALL
