SELECT coalesce(r.resource_type, 'total') AS resource_type, count(*) AS entry_count
FROM (
    FROM resources WHERE person_id <= 25
    QUALIFY resource_type <> 'Observation' OR row_number() OVER (PARTITION BY resource_type) <= 500
) r
GROUP BY ROLLUP (r.resource_type)
