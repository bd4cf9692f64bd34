-- uses: era_records
SELECT
    patient, code, era_start, max(end_date) AS era_end, count(*) AS exposure_count,
    list_unique(flatten(list(range(start_date - era_start, end_date - era_start + 1))))::INT AS covered_days,
    (era_end - era_start + 1 - covered_days)::INT AS gap_days
FROM era_records WHERE domain = 'drug_exposure' GROUP BY patient, code, era_start
