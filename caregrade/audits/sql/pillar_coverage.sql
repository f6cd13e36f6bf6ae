-- Providers and keys with measured values behind their scores.
-- uses: raw_scores, provider_pillar_profile
SELECT
    count(DISTINCT provider_id) FILTER (aoc <> 0) AS aoc_providers,
    count(DISTINCT score_key) FILTER (aoc <> 0) AS aoc_keys,
    count(DISTINCT score_key) FILTER (experience::DOUBLE <> 0) AS experience_keys,
    count(DISTINCT provider_id) FILTER (patient_measured) AS patient_providers,
    count(DISTINCT score_key) FILTER (patient_measured) AS patient_keys,
    count(DISTINCT (provider_id, payer_group)) FILTER (cost::DOUBLE <> 0) AS cost_provider_payers,
    (SELECT count(*) FROM provider_pillar_profile WHERE aoc_mean <> 0) AS profile_aoc_providers
FROM (
    SELECT
        *,
        (provider_id, category_key, payer_group) AS score_key,
        patient::DOUBLE <> 61 AND category_name <> 'OFFICE VISIT' AS patient_measured
    FROM raw_scores
    WHERE score_flag = 'Score'
)
