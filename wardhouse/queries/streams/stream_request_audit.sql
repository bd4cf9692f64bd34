WITH pauses AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY requester ORDER BY requested_at) AS pause
    FROM (SELECT DISTINCT * FROM cohort_requests WHERE requester IS NOT NULL)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY requester ORDER BY requested_at)
            AS session_no
    FROM pauses
)
SELECT
    requester, min(requested_at) AS session_start, max(requested_at) AS session_end,
    count(*) AS request_count,
    count(*) - count(*) FILTER (operation IN ('total_patients', 'cohort_by_condition',
        'condition_prevalence', 'measurement_summary')) AS disallowed_count
FROM numbered GROUP BY requester, session_no
