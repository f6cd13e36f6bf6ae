-- How far scores move when one pillar is left out.
-- uses: pillar_terms
SELECT care_level, pillar, count(*) AS row_count, avg(shift) AS mean_shift, max(shift) AS max_shift
FROM (
    SELECT
        care_level,
        pillar,
        if(
            points = missing,
            0,
            100 * abs((num - amount * points * 0.01)::DOUBLE / (den - points) - score)
        ) AS shift
    FROM pillar_terms
    WHERE category_name <> 'OFFICE VISIT'
)
GROUP BY ALL
