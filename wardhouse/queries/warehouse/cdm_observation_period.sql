SELECT
    rank() OVER (ORDER BY patient) AS observation_period_id, person_id,
    period_start AS observation_period_start_date, period_end AS observation_period_end_date,
    32817 AS period_type_concept_id
FROM periods
