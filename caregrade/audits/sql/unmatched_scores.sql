-- Source rows by whether they reach the roster, or why not.
-- uses: source_scores, provider_roster
SELECT source_table, outcome, count(*) AS row_count, count(DISTINCT provider_id) AS provider_count
FROM (
    SELECT
        source_table,
        provider_id,
        CASE
            WHEN provider_id IS NULL THEN 'no_provider'
            WHEN NOT EXISTS (FROM providers p WHERE p.provider_id = s.provider_id)
                THEN 'unknown_provider'
            WHEN NOT EXISTS (FROM provider_roster r WHERE r.provider_id = s.provider_id)
                THEN 'off_roster'
            WHEN source_table = 'experience_scores' AND NOT EXISTS (
                FROM provider_roster r
                WHERE r.provider_id = s.provider_id
                    AND r.category_key = s.category_key AND r.category_name = s.category_name
            ) THEN 'no_match'
            WHEN source_table = 'cost_scores' AND NOT EXISTS (
                FROM provider_roster r
                WHERE r.provider_id = s.provider_id
                    AND r.specialty_id = s.specialty_id AND r.payer_group = s.payer_group
            ) THEN 'no_match'
            WHEN score IS NULL THEN 'null_score'
            ELSE 'matched'
        END AS outcome
    FROM source_scores s
)
GROUP BY ALL
