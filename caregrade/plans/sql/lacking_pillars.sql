-- Filled rows with the required pillars that are not present; null at a level without rules.
-- uses: impute_pillars, level_rules
SELECT
    filled.*,
    [
        pillar FOR pillar IN required
        IF MAP {
            'experience': experience, 'quality': quality, 'patient': patient, 'cost': cost
        }[pillar] <= '0'
    ] AS lacking
FROM impute_pillars filled
LEFT JOIN level_rules USING (care_level)
