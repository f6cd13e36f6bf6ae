-- Cost scores that differ by 25 or more from the series' previous extract.
WITH series AS (
    SELECT provider_id, specialty_id, payer_group, snapshot_date, max(score) AS score
    FROM cost_scores
    WHERE score IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, earlier.snapshot_date AS previous_date, earlier.score AS previous_score
FROM series later
ASOF JOIN series earlier
    ON later.provider_id = earlier.provider_id AND later.specialty_id = earlier.specialty_id
    AND later.payer_group = earlier.payer_group AND later.snapshot_date > earlier.snapshot_date
WHERE abs(later.score::BIGINT - earlier.score) >= 25
