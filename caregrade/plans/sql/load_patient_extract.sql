-- The patient extract with named columns; the placeholder score 50 reads as 61.
SELECT
    _c0 AS provider_id,
    _c7 AS raw_score,
    if(_c7 = 50, 61, _c7)::VARCHAR AS patient,
    _c7 IS NOT DISTINCT FROM 50 AS remapped
FROM patient_scores
