-- Volume, late rows and null scores per load day and payer.
SELECT
    loaded_at::DATE AS load_date,
    payer_group,
    count(*) AS row_count,
    count(*) FILTER (loaded_at::DATE - snapshot_date >= 30) AS late_rows,
    count(*) - count(score) AS null_scores,
    avg(score) AS mean_score
FROM cost_scores
GROUP BY ALL
