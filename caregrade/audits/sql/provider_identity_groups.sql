-- Providers grouped by chains of shared registry numbers.
WITH RECURSIVE holders AS (
    SELECT DISTINCT provider_id, nullif(npi, '') AS npi
    FROM quality_detail
    WHERE provider_id IS NOT NULL
), reached (provider_id, other_id) AS (
    SELECT provider_id, provider_id FROM holders
    UNION
    SELECT reached.provider_id, sharer.provider_id
    FROM reached
    JOIN holders holder ON holder.provider_id = reached.other_id
    JOIN holders sharer ON sharer.npi = holder.npi
)
SELECT provider_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
