-- A score column per standard payer for each provider and category.
-- uses: best_scores, standard_payers
SELECT
    provider_id,
    category_key,
    max(composite_score) FILTER (payer_group = '001') AS score_001,
    max(composite_score) FILTER (payer_group = '003') AS score_003,
    max(composite_score) FILTER (payer_group = '005') AS score_005,
    max(composite_score) FILTER (payer_group = '524') AS score_524,
    max(composite_score) FILTER (payer_group = 'MLP') AS score_mlp,
    max(composite_score) FILTER (payer_group = 'UPG') AS score_upg,
    count(*) FILTER (NOT list_contains((FROM standard_payers), payer_group)) AS other_payers
FROM best_scores
GROUP BY ALL
