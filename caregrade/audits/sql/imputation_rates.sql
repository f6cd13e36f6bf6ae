-- Scored rows per category that rest on default or remapped values.
-- uses: category_scores
SELECT
    category_key,
    count(*) AS scored_rows,
    count(*) FILTER (no_patient) AS patient_defaulted,
    count(*) FILTER (remapped) AS patient_remapped,
    count(*) FILTER (no_quality) AS quality_defaulted,
    count(*) FILTER (no_patient OR remapped OR no_quality) / count(*) AS imputed_share
FROM (
    SELECT
        category_key,
        given IS NULL AS no_patient,
        patient = '61' AND 50 IN given AND 61 NOT IN given AS remapped,
        NOT EXISTS (
            FROM quality_scores q WHERE q.provider_id = c.provider_id AND q.score IS NOT NULL
        ) AS no_quality
    FROM category_scores c
    LEFT JOIN (
        SELECT _c0 AS provider_id, list(_c7) AS given
        FROM patient_scores
        WHERE _c7 IS NOT NULL
        GROUP BY ALL
    ) USING (provider_id)
    WHERE score_flag = 'Score'
)
GROUP BY ALL
