-- Typed conditions: onset and optional resolution dates.
SELECT patient AS patient_id,
       encounter AS encounter_id,
       code AS snomed_code,
       description AS condition_description,
       CAST("start" AS DATE) AS onset_date,
       CAST(NULLIF("stop", '') AS DATE) AS resolved_date
FROM conditions
