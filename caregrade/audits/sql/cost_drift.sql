-- The population stability index of each payer's extract against its previous one.
WITH extracts AS (
    SELECT
        payer_group, snapshot_date, count(*) AS row_count, avg(score) AS mean_score,
        histogram((score - 1) // 10) AS bins
    FROM cost_scores
    WHERE payer_group IS NOT NULL AND score BETWEEN 1 AND 100
    GROUP BY ALL
), shares AS (
    SELECT * EXCLUDE (bins), (coalesce(bins[bin], 0) + 1) / (row_count + 10) AS p
    FROM (SELECT *, unnest(range(10)) AS bin FROM extracts)
)
SELECT
    payer_group, snapshot_date, row_count, mean_score, previous_date,
    sum((p - q) * ln(p / q)) AS drift
FROM (
    SELECT *, lag(snapshot_date) OVER in_time AS previous_date, lag(p) OVER in_time AS q
    FROM shares
    WINDOW in_time AS (PARTITION BY payer_group, bin ORDER BY snapshot_date)
)
GROUP BY ALL
