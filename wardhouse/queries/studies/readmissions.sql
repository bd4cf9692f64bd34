WITH stays AS (
    SELECT *, greatest(start_date, end_date) AS discharge_date
    FROM visits WHERE visit_concept_id = 9201 AND start_date IS NOT NULL
)
SELECT
    s.encounter, s.patient, s.discharge_date, min(n.start_date) AS next_admission_date,
    coalesce(next_admission_date - s.discharge_date <= 30, false) AS readmitted
FROM stays s LEFT JOIN stays n ON n.patient = s.patient AND n.start_date > s.discharge_date
GROUP BY s.encounter, s.patient, s.discharge_date
