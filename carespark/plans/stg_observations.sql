-- Numeric observations only; a value that is not a number becomes NULL.
SELECT patient AS patient_id,
       NULLIF(encounter, '') AS encounter_id,
       CAST("date" AS TIMESTAMP) AS observed_at,
       code AS loinc_code,
       description AS observation_description,
       TRY_CAST(value AS DOUBLE) AS value_numeric,
       units
FROM observations
WHERE "type" = 'numeric'
