-- Encounters with at least one always-planned procedure.
SELECT DISTINCT encounter_id
FROM stg_procedures
WHERE encounter_id IS NOT NULL
  AND snomed_code IN ('367336001', '703423002', '108290001', '385798007', '265764009',
                      '33195004', '447759004', '384692006', '302497006')
