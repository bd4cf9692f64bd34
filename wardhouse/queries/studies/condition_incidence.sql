WITH onsets AS (
    SELECT patient, code, min(start_date) AS onset FROM conditions WHERE code IS NOT NULL GROUP BY ALL
), cases AS (
    SELECT code, year(onset)::INT AS calendar_year, count(*) AS case_count
    FROM onsets JOIN periods USING (patient) WHERE onset BETWEEN period_start AND period_end GROUP BY ALL
), person_years AS (
    SELECT *, unnest(range(year(period_start), year(period_end) + 1))::INT AS calendar_year
    FROM periods WHERE period_start <= period_end
)
SELECT
    code, calendar_year, case_count,
    sum(greatest(0, 1 + (least(period_end, onset, make_date(calendar_year, 12, 31))
        - greatest(period_start, make_date(calendar_year, 1, 1)))))::BIGINT AS days_at_risk,
    365250.0::DOUBLE * case_count / days_at_risk AS rate
FROM cases JOIN person_years USING (calendar_year) LEFT JOIN onsets USING (patient, code)
GROUP BY code, calendar_year, case_count
