-- Published rows per score band.
-- uses: publish_scores
SELECT
    band,
    count(provider_id) AS row_count,
    count(*) FILTER (category_name = 'OFFICE VISIT') AS office_visit_rows
FROM (
    VALUES
        ('<=50', '-inf'::DOUBLE, 50), ('50-60', 50, 60), ('60-70', 60, 70),
        ('70-80', 70, 80), ('80-90', 80, 90), ('>90', 90, 'inf'::DOUBLE)
) AS bands (band, above, up_to)
LEFT JOIN publish_scores ON round(composite_score, 9) > above AND round(composite_score, 9) <= up_to
GROUP BY ALL
