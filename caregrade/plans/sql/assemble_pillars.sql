-- Each roster row's greatest match of every pillar. All but aoc are compared as text.
-- uses: provider_roster, load_patient_extract
SELECT
    r.* REPLACE (nullif(r.payer_group, '') AS payer_group),
    coalesce((
        SELECT max(coalesce(round(s.score, 2), 0)) FROM aoc_scores s
        WHERE s.provider_id = r.provider_id
    ), 0)::DECIMAL(18, 6) AS aoc,
    (
        SELECT max(s.score::VARCHAR) FROM experience_scores s
        WHERE s.provider_id = r.provider_id
            AND s.category_key = r.category_key AND s.category_name = r.category_name
    ) AS experience,
    (
        SELECT max(s.patient) FROM load_patient_extract s WHERE s.provider_id = r.provider_id
    ) AS patient,
    (
        SELECT max(s.score::VARCHAR) FROM cost_scores s
        WHERE s.provider_id = r.provider_id
            AND s.specialty_id = r.specialty_id AND s.payer_group = r.payer_group
    ) AS cost,
    (
        SELECT max(s.score::VARCHAR) FROM quality_scores s WHERE s.provider_id = r.provider_id
    ) AS quality
FROM (SELECT DISTINCT * EXCLUDE (specialty_code) FROM provider_roster) r
