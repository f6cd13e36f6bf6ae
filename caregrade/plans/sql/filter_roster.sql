-- The roster rows that reach a named category.
-- uses: override_level
SELECT * FROM override_level WHERE category_name IS NOT NULL
