-- Null keys, repeated rows and repeated keys of each scoring source.
WITH every_row (source_table, whole, key_parts) AS (
    SELECT 'providers', t::VARCHAR, [provider_id::VARCHAR] FROM providers t
    UNION ALL
    SELECT 'provider_specialties', t::VARCHAR, [provider_id::VARCHAR, specialty_id::VARCHAR]
    FROM provider_specialties t
    UNION ALL
    SELECT 'specialties', t::VARCHAR, [specialty_id::VARCHAR] FROM specialties t
    UNION ALL
    SELECT 'specialty_categories', t::VARCHAR, [specialty_id::VARCHAR, category_key::VARCHAR]
    FROM specialty_categories t
    UNION ALL
    SELECT 'category_levels', t::VARCHAR, [category_key::VARCHAR] FROM category_levels t
    UNION ALL
    SELECT 'cost_scores', t::VARCHAR, [provider_id::VARCHAR, specialty_id::VARCHAR, payer_group]
    FROM cost_scores t
    UNION ALL
    SELECT 'aoc_scores', t::VARCHAR, [provider_id::VARCHAR] FROM aoc_scores t
    UNION ALL
    SELECT
        'experience_scores', t::VARCHAR,
        [provider_id::VARCHAR, category_key::VARCHAR, category_name]
    FROM experience_scores t
    UNION ALL
    SELECT 'patient_scores', t::VARCHAR, [_c0::VARCHAR] FROM patient_scores t
    UNION ALL
    SELECT 'quality_scores', t::VARCHAR, [provider_id::VARCHAR] FROM quality_scores t
    UNION ALL
    SELECT 'office_visit_providers', t::VARCHAR, [provider_id::VARCHAR]
    FROM office_visit_providers t
)
SELECT
    source_table,
    count(*) AS row_count,
    count(*) - count(DISTINCT whole) AS repeated_rows,
    count(*) FILTER (NOT keyed) AS null_key_rows,
    count(DISTINCT key_parts) FILTER (keyed) AS key_count,
    count(DISTINCT key_parts) FILTER (keyed AND key_rows > 1) AS repeated_keys,
    max(if(keyed, key_rows, 0)) AS largest_key_rows
FROM (
    SELECT
        *,
        list_count(key_parts) = len(key_parts) AS keyed,
        count(*) OVER (PARTITION BY source_table, key_parts) AS key_rows
    FROM every_row
)
GROUP BY ALL
