-- Quality scores more than 0.10 from the measure-weighted mean of the provider's detail.
SELECT DISTINCT provider_id, score, measures, detail_mean
FROM quality_scores
JOIN (
    SELECT
        provider_id,
        sum(measures)::BIGINT AS measures,
        sum(score * measures) / sum(measures) AS detail_mean
    FROM (SELECT DISTINCT * FROM quality_detail WHERE score IS NOT NULL AND measures > 0)
    GROUP BY ALL
) USING (provider_id)
WHERE round(abs(score - detail_mean), 12) > 0.10
