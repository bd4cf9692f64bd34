SELECT coalesce(r.resource_type, 'total') AS resource_type, count(*) AS entry_count
FROM resources r GROUP BY ROLLUP (r.resource_type)
