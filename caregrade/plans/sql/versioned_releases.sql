-- Each payer's totals in the release that is current after each of four steps.
-- uses: earlier_raw_scores, revised_raw_scores
SELECT
    step, payer_group,
    count(*) AS raw_rows, count(score) AS published_rows,
    fsum(score) AS raw_sum, fsum(100 * score) AS published_sum
FROM (
    SELECT unnest(['first', 'stopped', 'restored']) AS step, payer_group, score
    FROM earlier_raw_scores
    UNION ALL
    SELECT 'second', payer_group, score FROM revised_raw_scores
)
GROUP BY ALL
