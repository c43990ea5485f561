-- Typed encounters: wall-clock timestamps, double money, blank reasons as NULL.
SELECT id AS encounter_id,
       patient AS patient_id,
       organization AS organization_id,
       provider AS provider_id,
       payer AS payer_id,
       encounterclass AS encounter_class,
       CAST(NULLIF("start", '') AS TIMESTAMP) AS started_at,
       CAST(NULLIF("stop", '') AS TIMESTAMP) AS ended_at,
       code AS encounter_code,
       description AS encounter_description,
       CAST(total_claim_cost AS DOUBLE) AS total_claim_cost,
       CAST(payer_coverage AS DOUBLE) AS payer_coverage,
       NULLIF(reasoncode, '') AS reason_code,
       NULLIF(reasondescription, '') AS reason_description
FROM encounters
