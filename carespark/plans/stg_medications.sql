-- Typed medications: optional stop, integer dispenses, double cost.
SELECT patient AS patient_id,
       encounter AS encounter_id,
       code AS rxnorm_code,
       description AS medication_description,
       CAST("start" AS TIMESTAMP) AS started_at,
       CAST(NULLIF("stop", '') AS TIMESTAMP) AS stopped_at,
       CAST(dispenses AS INTEGER) AS dispenses,
       CAST(totalcost AS DOUBLE) AS total_cost
FROM medications
