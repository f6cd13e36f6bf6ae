-- The roster with every payer that each provider has cost rows for.
-- uses: filter_roster
SELECT *
FROM filter_roster
LEFT JOIN (SELECT DISTINCT provider_id, payer_group FROM cost_scores) USING (provider_id)
