-- Each provider's rank and percentile within its category and payer.
-- uses: best_scores
SELECT
    *,
    count(*) OVER peers AS peer_count,
    rank() OVER (peers ORDER BY round(composite_score, 9) DESC) AS peer_rank,
    100 * cume_dist() OVER (peers ORDER BY round(composite_score, 9)) AS percentile
FROM best_scores
WINDOW peers AS (PARTITION BY category_key, payer_group)
