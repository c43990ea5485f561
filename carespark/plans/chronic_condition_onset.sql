-- Earliest onset per patient and chronic condition group.
WITH codes(snomed_code, condition_group) AS (VALUES
    ('44054006', 'diabetes'), ('59621000', 'hypertension'), ('88805009', 'heart_failure'),
    ('53741008', 'coronary_heart_disease'), ('431855005', 'chronic_kidney_disease'),
    ('431856006', 'chronic_kidney_disease'), ('433144002', 'chronic_kidney_disease'),
    ('431857002', 'chronic_kidney_disease'), ('46177005', 'chronic_kidney_disease'),
    ('87433001', 'copd'), ('185086009', 'copd'))
SELECT c.patient_id, r.condition_group, min(c.onset_date) AS first_onset_date
FROM stg_conditions c JOIN codes r ON c.snomed_code = r.snomed_code
GROUP BY 1, 2
