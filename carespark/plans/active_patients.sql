-- Distinct (start year, patient) over every encounter.
SELECT DISTINCT CAST(year(started_at) AS INTEGER) AS measurement_year, patient_id
FROM stg_encounters
