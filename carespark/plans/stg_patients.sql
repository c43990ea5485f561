-- Typed patients: one row per raw row.
SELECT id AS patient_id,
       CAST(NULLIF(birthdate, '') AS DATE) AS birth_date,
       CAST(NULLIF(deathdate, '') AS DATE) AS death_date,
       gender, race, ethnicity, state, county
FROM patients
