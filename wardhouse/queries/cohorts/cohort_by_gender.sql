-- uses: match_labels
SELECT *, (sum(patient_count) OVER (PARTITION BY term))::BIGINT AS cohort_size
FROM (
    SELECT term, gender, count(DISTINCT patient) AS patient_count
    FROM match_labels JOIN conditions USING (code) JOIN persons USING (patient)
    GROUP BY ALL
)
