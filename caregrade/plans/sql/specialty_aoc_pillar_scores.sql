-- Pillar scores in which aoc is matched by provider and specialty.
-- uses: assemble_pillars
SELECT
    provider_id, is_md_do, category_key, category_name, care_level, payer_group,
    max(coalesce(round(score, 2), 0))::DECIMAL(18, 6) AS aoc,
    max(COLUMNS(['experience', 'patient', 'cost', 'quality']))
FROM assemble_pillars
LEFT JOIN aoc_scores USING (provider_id, specialty_id)
GROUP BY ALL
