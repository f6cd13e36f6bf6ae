-- Providers with at least 0.1% of the cost rows that name one.
SELECT provider_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM cost_scores
WHERE provider_id IS NOT NULL
GROUP BY provider_id
QUALIFY row_estimate * 1000 >= total_rows
