WITH progress AS (
    SELECT CASE
        WHEN index_date IS NULL THEN 1
        WHEN (year(index_date) - year(birth_date) >= 18) IS NOT TRUE THEN 2
        WHEN NOT EXISTS (FROM visits e WHERE e.patient = p.patient AND index_date - start_date >= 365) THEN 3
        WHEN NOT EXISTS (
            FROM drugs e WHERE e.patient = p.patient AND start_date - index_date BETWEEN 0 AND 90) THEN 4
        WHEN NOT EXISTS (
            FROM readings e WHERE e.patient = p.patient AND start_date - index_date BETWEEN 0 AND 365
                AND code = '700105-4' AND number >= 6.5) THEN 5
        ELSE 6 END AS reached
    FROM persons p LEFT JOIN members USING (patient)
)
SELECT
    step::INT AS step,
    (SELECT count(*) FROM progress WHERE reached >= step) AS remaining,
    (SELECT count(*) FROM progress WHERE reached = step - 1) AS removed
FROM range(1, 7) t (step)
