-- Office-visit scores in the layout of the raw table, once for each standard payer.
-- uses: office_visit_scores, standard_payers
SELECT
    provider_id, is_md_do,
    485::BIGINT AS category_key, 'OFFICE VISIT' AS category_name, NULL::INT AS care_level,
    unnest((FROM standard_payers)) AS payer_group,
    0::DECIMAL(18, 6) AS aoc, '0.0' AS experience, '0.0' AS patient,
    '0.0' AS cost, '0.0' AS quality,
    'Score' AS score_flag,
    0 AS experience_missing, 0 AS quality_missing, 0 AS patient_missing, 0 AS aoc_missing,
    0 AS cost_missing, 0 AS missing_points, 0 AS den, 0::DECIMAL(18, 6) AS num,
    score
FROM office_visit_scores
