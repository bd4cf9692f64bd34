SELECT
    coalesce(d.domain, 'total') AS domain,
    count(patient) AS row_count,
    count(target) AS updated_count,
    count(patient) - count(target) AS unmapped_count,
    if(row_count = 0, 0, 100.0::DOUBLE * unmapped_count / row_count) AS unmapped_pct,
    count(DISTINCT target) AS concept_count,
    0::BIGINT AS rerun_updated_count
FROM domains d LEFT JOIN domain_events e ON e.domain = d.domain LEFT JOIN mappings USING (code)
GROUP BY ROLLUP (d.domain)
