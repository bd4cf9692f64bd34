WITH has AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS patients FROM (SELECT DISTINCT patient, code FROM conditions)
)
SELECT
    a.code AS code_a, b.code AS code_b, count(*) AS both_count, a.patients AS count_a, b.patients AS count_b,
    count(*) * (SELECT count(*) FROM persons) / (a.patients * b.patients) AS lift
FROM has a JOIN has b ON a.patient = b.patient AND a.code < b.code
GROUP BY a.code, b.code, a.patients, b.patients
HAVING count(*) >= 5
