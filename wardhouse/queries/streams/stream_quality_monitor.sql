SELECT
    coalesce(strftime(start_date, '%Y-%m'), 'unknown') AS event_month,
    count(*) AS row_count,
    count(*) - count(person_id) AS unknown_patients,
    count(*) - count(type) AS null_types,
    count(*) FILTER (domain = 'measurement' AND number IS NULL) AS unreadable_values,
    count(*) FILTER (domain = 'measurement' AND number <= 0
        AND code IN ('8302-2', '29463-7', '39156-5', '8310-5', '8867-4')) AS nonpositive_vitals
FROM all_events LEFT JOIN persons USING (patient)
WHERE source_table = 'raw_observations'
GROUP BY event_month
