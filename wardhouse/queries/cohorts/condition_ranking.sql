-- All condition labels, ranked by their distinct patients.
SELECT
    (row_number() OVER (ORDER BY count(DISTINCT patient) DESC, l.description))::INT AS position,
    l.description,
    count(DISTINCT patient) AS patient_count
FROM conditions JOIN condition_labels l USING (code)
GROUP BY l.description
