-- Both procedure layouts stacked: start in the current one, date in the older one.
SELECT patient AS patient_id, encounter AS encounter_id,
       CAST("start" AS TIMESTAMP) AS performed_at,
       code AS snomed_code, description AS procedure_description
FROM procedures
UNION ALL
SELECT patient, encounter, CAST("date" AS TIMESTAMP), code, description
FROM legacy_procedures
