-- The cohort of each office-visit provider's specialties and categories.
SELECT
    * EXCLUDE (cohort),
    (cohort = 'bh')::INT AS bh,
    (cohort = 'fm')::INT AS fm,
    (cohort = 'peds')::INT AS peds,
    (cohort = 'uncat')::INT AS uncat
FROM (
    SELECT DISTINCT
        provider_id, specialty_id, category_key,
        CASE
            WHEN category_key BETWEEN 486 AND 495 THEN 'fm'
            WHEN category_key BETWEEN 496 AND 504 THEN 'peds'
            WHEN category_key = 515 THEN 'bh'
            ELSE 'uncat'
        END AS cohort
    FROM office_visit_providers
    LEFT JOIN provider_specialties USING (provider_id)
    LEFT JOIN specialty_categories USING (specialty_id)
)
