-- uses: cdm_measurement
-- The ids are those of a run that finds all files in its first batch.
SELECT * EXCLUDE (measurement_concept_id, measurement_type_concept_id) FROM cdm_measurement
