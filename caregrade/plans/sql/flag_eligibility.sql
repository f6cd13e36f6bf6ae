-- Filled rows marked by whether they can be scored.
-- uses: lacking_pillars
SELECT
    * EXCLUDE (lacking),
    if(
        if(category_name = 'OFFICE VISIT', is_md_do, lacking = [] AND (is_md_do OR care_level = 4)),
        'Score',
        'No Score'
    ) AS score_flag
FROM lacking_pillars
