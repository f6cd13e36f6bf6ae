-- Each pillar's greatest value across a provider's specialties.
-- uses: assemble_pillars
SELECT
    provider_id, is_md_do, category_key, category_name, care_level, payer_group,
    max(COLUMNS(['aoc', 'experience', 'patient', 'cost', 'quality']))
FROM assemble_pillars
GROUP BY ALL
