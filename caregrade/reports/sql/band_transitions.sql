-- Scores by their band in the earlier release and in the current one.
-- uses: snapshot_scores, publish_scores
WITH banded AS (
    SELECT
        release, provider_id, category_key, payer_group,
        ['<=50', '50-60', '60-70', '70-80', '80-90', '>90'][
            least(greatest(ceil(round(max(composite_score), 9) / 10) - 4, 1), 6)::INT
        ] AS band
    FROM (
        SELECT 'old' AS release, * FROM snapshot_scores
        UNION ALL
        SELECT 'new', * FROM publish_scores
    )
    GROUP BY ALL
)
SELECT old_band, new_band, count(*) AS score_count
FROM (
    SELECT
        max(band) FILTER (release = 'old') AS old_band,
        max(band) FILTER (release = 'new') AS new_band
    FROM banded
    GROUP BY provider_id, category_key, payer_group
)
GROUP BY ALL
