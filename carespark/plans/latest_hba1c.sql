-- Latest non-NULL HbA1c per patient and year; the highest value wins at a tied instant.
WITH h AS (
    SELECT patient_id, CAST(year(observed_at) AS INTEGER) AS measurement_year, observed_at, value_numeric
    FROM stg_observations WHERE loinc_code = '4548-4'
), g AS (
    SELECT patient_id, measurement_year,
           max(observed_at) FILTER (WHERE value_numeric IS NOT NULL) AS last_at
    FROM h GROUP BY patient_id, measurement_year
)
SELECT g.patient_id, g.measurement_year, max(h.value_numeric) AS a1c
FROM g LEFT JOIN h
  ON h.patient_id IS NOT DISTINCT FROM g.patient_id
 AND h.measurement_year = g.measurement_year
 AND h.observed_at = g.last_at
GROUP BY g.patient_id, g.measurement_year
