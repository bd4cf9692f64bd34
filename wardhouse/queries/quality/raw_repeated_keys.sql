SELECT
    source_table, patient, code, start AS event_time,
    count(*) AS row_count, count(DISTINCT all_events) AS version_count
FROM all_events
WHERE patient IS NOT NULL AND code IS NOT NULL AND start IS NOT NULL
GROUP BY source_table, patient, code, start
HAVING count(*) > 1
