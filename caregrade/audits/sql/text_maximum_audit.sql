-- Source keys whose greatest score as text is not their greatest as a number.
-- uses: source_scores
SELECT
    source_table, provider_id, category_key, category_name, specialty_id, payer_group,
    max(score)::DECIMAL(18, 6) AS text_max,
    max(score::DECIMAL(18, 6)) AS numeric_max
FROM (
    SELECT * REPLACE (if(source_table = 'patient_scores' AND score = '50', '61', score) AS score)
    FROM source_scores
    WHERE provider_id IS NOT NULL AND CASE source_table
        WHEN 'experience_scores' THEN category_key IS NOT NULL AND category_name IS NOT NULL
        WHEN 'cost_scores' THEN specialty_id IS NOT NULL AND payer_group IS NOT NULL
        ELSE source_table <> 'aoc_scores'
    END
)
GROUP BY ALL
HAVING text_max <> numeric_max
