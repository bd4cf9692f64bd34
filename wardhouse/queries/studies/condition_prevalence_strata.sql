WITH strata AS (
    SELECT
        patient,
        unnest([gender, gender, 'all', 'all']) AS gender,
        unnest([decade, 'all', decade, 'all']) AS birth_decade
    FROM (SELECT *, coalesce((year(birth_date) // 10 * 10)::VARCHAR, 'unknown') AS decade FROM persons)
)
SELECT
    code, gender, birth_decade, count(DISTINCT patient) AS patient_count, population,
    patient_count / population AS prevalence
FROM conditions
JOIN (SELECT *, count(*) OVER (PARTITION BY gender, birth_decade) AS population FROM strata) USING (patient)
WHERE code IS NOT NULL
GROUP BY code, gender, birth_decade, population
