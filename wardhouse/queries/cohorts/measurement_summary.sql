SELECT
    term, count(number) AS n, avg(number) AS mean_exact, round(avg(number), 2) AS mean,
    min(number) AS min_value, max(number) AS max_value,
    coalesce(min(nullif(units, '')), min(units)) AS unit
FROM unnest(['Hemoglobin A1c', 'Body Height', 'weight', 'shoe size']) t (term)
LEFT JOIN observation_labels l ON l.description ILIKE concat('%', term, '%')
LEFT JOIN measurements m ON m.code = l.code AND number IS NOT NULL
GROUP BY term
