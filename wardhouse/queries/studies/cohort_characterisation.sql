WITH shares AS (
    SELECT
        domain, code,
        count(DISTINCT m.patient) AS member_count,
        count(DISTINCT e.patient) - count(DISTINCT m.patient) AS other_count,
        member_count / nullif((SELECT count(*) FROM members), 0) AS a,
        other_count / nullif((SELECT count(*) FROM persons ANTI JOIN members USING (patient)), 0) AS b
    FROM domain_events e LEFT JOIN members m ON m.patient = e.patient
    WHERE source_table <> 'raw_observations' AND code IS NOT NULL
    GROUP BY domain, code
)
SELECT
    * RENAME (a AS member_share, b AS other_share),
    (a - b) / nullif(sqrt((a * (1 - a) + b * (1 - b)) / 2), 0) AS std_difference
FROM shares
