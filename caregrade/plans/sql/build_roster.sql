-- Every provider row with its specialties, categories and listed levels.
SELECT
    provider_id, is_md_do, specialty_id, nullif(specialty_code, '') AS specialty_code,
    category_key, nullif(category_name, '') AS category_name, care_level
FROM providers
LEFT JOIN provider_specialties USING (provider_id)
LEFT JOIN specialties USING (specialty_id)
LEFT JOIN specialty_categories USING (specialty_id)
LEFT JOIN category_levels USING (category_key)
