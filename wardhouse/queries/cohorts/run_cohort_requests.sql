-- uses: condition_ranking
WITH requests AS (
    SELECT DISTINCT
        request_id, operation,
        regexp_replace(term, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS search,
        CASE WHEN top_n IS NULL THEN 10 WHEN regexp_full_match(top_n, ' *[+-]?\d+ *')
            THEN least(greatest(TRY_CAST(top_n AS DOUBLE), 1), 100)::INT END AS size,
        CASE WHEN operation = 'total_patients' THEN NULL
            WHEN operation = 'condition_prevalence' THEN if(size IS NULL, 'top_n', NULL)
            WHEN operation IN ('cohort_by_condition', 'measurement_summary')
                THEN if(search <> '', NULL, 'term')
            ELSE 'operation' END AS error
    FROM cohort_requests
), questions AS (
    SELECT DISTINCT operation, search, size FROM requests WHERE error IS NULL
), answers AS (
    SELECT *, (SELECT count(*) FROM persons) AS n FROM questions WHERE operation = 'total_patients'
    UNION ALL BY NAME
    SELECT
        q.*, count(DISTINCT patient) AS n,
        count(DISTINCT patient) FILTER (gender = 'male') AS n_male,
        count(DISTINCT patient) FILTER (gender = 'female') AS n_female,
        count(DISTINCT patient) FILTER (gender = 'unknown') AS n_unknown
    FROM questions q
    LEFT JOIN condition_labels l ON l.description ILIKE concat('%', search, '%')
    LEFT JOIN conditions USING (code)
    LEFT JOIN persons USING (patient)
    WHERE operation = 'cohort_by_condition' GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        q.*, count(number) AS n, avg(number) AS mean_exact, round(avg(number), 2) AS mean,
        min(number) AS min_value, max(number) AS max_value,
        coalesce(min(nullif(units, '')), min(units)) AS unit
    FROM questions q
    LEFT JOIN observation_labels l ON l.description ILIKE concat('%', search, '%')
    LEFT JOIN measurements m ON m.code = l.code AND number IS NOT NULL
    WHERE operation = 'measurement_summary' GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        q.*, count(position) AS n,
        coalesce(list(description ORDER BY position) FILTER (position > 0), []) AS labels,
        coalesce(list(patient_count ORDER BY position) FILTER (position > 0), []) AS patient_counts
    FROM questions q LEFT JOIN condition_ranking ON position <= size
    WHERE operation = 'condition_prevalence' GROUP BY ALL
)
SELECT request_id, if(error IS NULL, 'OK', 'ERROR') AS status, error, a.* EXCLUDE (operation, search, size)
FROM requests r
LEFT JOIN answers a ON a.operation = r.operation
    AND a.search IS NOT DISTINCT FROM r.search AND a.size IS NOT DISTINCT FROM r.size
