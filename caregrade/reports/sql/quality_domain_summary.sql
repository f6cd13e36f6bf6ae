-- Measure-weighted quality by specialty and domain.
-- uses: label_domains
SELECT
    specialty_id,
    domain_name,
    count(DISTINCT provider_id) AS provider_count,
    sum(measures)::BIGINT AS measure_count,
    sum(score * measures) / sum(measures) AS weighted_score
FROM (SELECT DISTINCT * FROM label_domains WHERE score IS NOT NULL AND measures > 0)
JOIN (SELECT DISTINCT * FROM provider_specialties WHERE specialty_id IS NOT NULL)
    USING (provider_id)
GROUP BY ALL
