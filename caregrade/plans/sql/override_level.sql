-- The distinct roster rows after the level override.
-- uses: build_roster, override_categories
SELECT DISTINCT * REPLACE (
    if(is_md_do IS FALSE AND category_key IN (FROM override_categories), 4, care_level)
        AS care_level
)
FROM build_roster
