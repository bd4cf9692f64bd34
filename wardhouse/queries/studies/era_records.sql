-- Conditions and drugs, each with the start of its era: the last start that nothing earlier reaches.
WITH spans AS (
    SELECT domain, patient, code, start_date, greatest(start_date, stop_date) AS end_date
    FROM domain_events
    WHERE domain IN ('condition_occurrence', 'drug_exposure') AND code IS NOT NULL AND start_date IS NOT NULL
), openings AS (
    SELECT DISTINCT domain, patient, code, start_date AS era_start
    FROM spans s
    WHERE NOT EXISTS (
        FROM spans e
        WHERE e.domain = s.domain AND e.patient = s.patient AND e.code = s.code
            AND e.start_date < s.start_date AND s.start_date - e.end_date <= 30)
)
SELECT s.*, era_start
FROM spans s ASOF JOIN openings o
    ON o.domain = s.domain AND o.patient = s.patient AND o.code = s.code AND s.start_date >= era_start
