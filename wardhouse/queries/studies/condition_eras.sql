-- uses: era_records
SELECT patient, code, era_start, max(end_date) AS era_end, count(*) AS record_count
FROM era_records WHERE domain = 'condition_occurrence' GROUP BY ALL
