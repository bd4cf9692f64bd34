WITH open_rows AS (
    SELECT *, count(description) OVER (PARTITION BY domain, code, description) AS votes
    FROM domain_events ANTI JOIN mappings USING (code) WHERE code IS NOT NULL
), codes AS (
    SELECT
        domain, code AS source_code, first(description ORDER BY votes DESC, description) AS label,
        count(*) AS row_count, count(DISTINCT patient) AS patient_count
    FROM open_rows GROUP BY ALL
)
SELECT
    *, row_number() OVER gain AS position,
    sum(row_count) OVER gain / sum(row_count) OVER (PARTITION BY domain) AS cumulative_share
FROM codes
WINDOW gain AS (PARTITION BY domain ORDER BY row_count DESC, source_code)
