-- Every count of the six audits of a release.
-- uses: qa_report, score_bands, payer_coverage, pillar_coverage
-- uses: provider_pillar_profile, office_visit_listing
SELECT 'qa_report' AS audit, metric, care_level::VARCHAR AS item, total FROM qa_report
UNION ALL
SELECT 'score_bands', metric, band, total
FROM score_bands UNPIVOT (total FOR metric IN (row_count, office_visit_rows))
UNION ALL
SELECT 'payer_coverage', 'provider_categories', payer_group, provider_categories
FROM payer_coverage
UNION ALL
SELECT 'pillar_coverage', metric, NULL, total
FROM pillar_coverage UNPIVOT (total FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'provider_pillar_profile', 'row_count', NULL, count(*) FROM provider_pillar_profile
UNION ALL
SELECT 'office_visit_listing', 'row_count', NULL, count(*) FROM office_visit_listing
