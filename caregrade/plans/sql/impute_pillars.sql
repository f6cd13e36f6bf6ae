-- Completed rows with defaults in place of absent pillars.
-- uses: complete_payers
SELECT * REPLACE (
    coalesce(experience, '0') AS experience,
    coalesce(patient, '61') AS patient,
    coalesce(cost, '0') AS cost,
    coalesce(quality, '0.61') AS quality
)
FROM complete_payers
