WITH first_uses AS (
    SELECT patient, reasoncode, code, min(start_date) AS day
    FROM drugs WHERE code <> '' AND reasoncode <> '' AND start_date IS NOT NULL GROUP BY ALL
), taken AS (
    SELECT reasoncode, string_agg(code, ' > ' ORDER BY day, code) AS pathway, count(*)::INT AS drug_count
    FROM first_uses GROUP BY patient, reasoncode
)
SELECT *, patient_count / sum(patient_count) OVER (PARTITION BY reasoncode) AS share
FROM (SELECT *, count(*) AS patient_count FROM taken GROUP BY ALL)
