-- The figures of a release with revised weights that the standard rules would give otherwise.
-- uses: revised_raw_scores, category_scores
WITH both_workings AS (
    SELECT true AS is_stored, * FROM revised_raw_scores
    UNION ALL BY NAME
    SELECT false AS is_stored, * FROM category_scores
), figures AS (
    FROM (
        SELECT
            is_stored, provider_id, is_md_do, category_key, category_name, care_level, payer_group,
            cost, COLUMNS('missing|^den$|^num$|^score$')::DOUBLE
        FROM both_workings
        WHERE category_name <> 'OFFICE VISIT'
    ) UNPIVOT (figure FOR field IN (COLUMNS('missing|^den$|^num$|^score$')))
), compared AS (
    SELECT
        * EXCLUDE (is_stored, figure),
        max(figure) FILTER (is_stored) AS stored,
        max(figure) FILTER (NOT is_stored) AS expected
    FROM figures
    GROUP BY ALL
)
SELECT
    'arithmetic' AS check_name, provider_id, category_key, category_name, payer_group,
    field, stored, expected
FROM compared
WHERE coalesce(abs(stored - expected) > 1e-9, true)
