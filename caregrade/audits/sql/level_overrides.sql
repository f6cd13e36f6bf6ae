-- Providers by credential in each override category and listed level.
-- uses: build_roster, override_categories
SELECT
    category_key,
    care_level AS listed_level,
    count(DISTINCT provider_id) FILTER (NOT is_md_do) AS overridden_providers,
    count(DISTINCT provider_id) FILTER (is_md_do) AS md_do_providers,
    count(DISTINCT provider_id) FILTER (is_md_do IS NULL) AS unknown_providers
FROM build_roster
WHERE category_name IS NOT NULL AND category_key IN (FROM override_categories)
GROUP BY ALL
