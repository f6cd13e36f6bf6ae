-- Each provider's mean of its four highest, five highest and all cost scores.
SELECT
    provider_id,
    list_count(best_first) AS value_count,
    list_avg(best_first[:4]) AS top4_mean,
    list_avg(best_first[:5]) AS top5_mean,
    list_avg(best_first) AS all_mean
FROM (
    SELECT provider_id, list(score ORDER BY score DESC NULLS LAST) AS best_first
    FROM cost_scores
    WHERE provider_id IS NOT NULL
    GROUP BY ALL
)
