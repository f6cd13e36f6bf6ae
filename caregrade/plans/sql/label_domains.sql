-- The quality detail with domain names in place of codes.
SELECT npi, provider_id, measures, score, domain_name
FROM quality_detail
LEFT JOIN (
    VALUES
        ('PRV', 'Prevention'), ('CHR', 'Chronic care'), ('MED', 'Medication use'),
        ('IMG', 'Imaging'), ('LAB', 'Laboratory tests'), ('SUR', 'Surgery'),
        ('SAF', 'Safety'), ('FUP', 'Follow-up')
) AS lookup (domain_code, domain_name) USING (domain_code)
