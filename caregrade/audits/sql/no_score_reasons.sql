-- Unscored rows by care level and the first reason that applies.
-- uses: lacking_pillars
SELECT
    care_level,
    CASE
        WHEN category_name = 'OFFICE VISIT' THEN 'office_credential'
        WHEN lacking IS NULL THEN 'no_level'
        WHEN care_level < 4 AND is_md_do IS NOT TRUE THEN 'credential'
        ELSE array_to_string(lacking, '+')
    END AS reason,
    count(*) AS row_count,
    count(DISTINCT provider_id) AS provider_count
FROM (SELECT DISTINCT * FROM lacking_pillars)
WHERE reason <> '' AND NOT (reason = 'office_credential' AND is_md_do IS TRUE)
GROUP BY ALL
