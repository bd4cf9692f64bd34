-- uses: quality_counts
SELECT
    count(*) AS total_checks,
    count(*) FILTER (passed) AS passed_checks,
    count(*) FILTER (NOT passed) AS failed_checks,
    sum(if(passed, 0, n_violations))::BIGINT AS violations,
    sum(if(passed, n_violations, 0))::BIGINT AS informational_findings,
    bool_and(passed) AS passed
FROM quality_counts
