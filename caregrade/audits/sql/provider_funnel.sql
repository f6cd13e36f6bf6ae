-- Distinct providers at each stage.
-- uses: provider_roster, pillar_scores, category_scores, publish_scores
SELECT *
FROM (
    VALUES
        (1, 'source', (SELECT count(DISTINCT provider_id) FROM providers)),
        (2, 'roster', (SELECT count(DISTINCT provider_id) FROM provider_roster)),
        (3, 'pillars', (SELECT count(DISTINCT provider_id) FROM pillar_scores)),
        (4, 'weighted', (SELECT count(DISTINCT provider_id) FROM category_scores)),
        (5, 'eligible', (
            SELECT count(DISTINCT provider_id) FROM category_scores WHERE score_flag = 'Score'
        )),
        (6, 'published', (SELECT count(DISTINCT provider_id) FROM publish_scores))
) AS funnel (stage_number, stage, provider_count)
