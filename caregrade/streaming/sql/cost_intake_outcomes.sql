-- Cost rows by extract and by whether they are bad, accepted or redelivered.
SELECT snapshot_date, outcome, count(*) AS row_count
FROM (
    SELECT
        snapshot_date,
        CASE
            WHEN provider_id IS NULL OR specialty_id IS NULL OR coalesce(payer_group, '') = ''
                THEN 'bad_key'
            WHEN (score BETWEEN 0 AND 100) IS NOT TRUE THEN 'bad_score'
            WHEN row_number() OVER (
                PARTITION BY provider_id, specialty_id, payer_group, score, snapshot_date
            ) = 1 THEN 'accepted'
            ELSE 'duplicate'
        END AS outcome
    FROM cost_scores
)
GROUP BY ALL
