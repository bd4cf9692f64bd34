SELECT domain, code AS source_code, 'ICD10_FR' AS source_vocabulary_id, code AS source_code_description
FROM domain_events ANTI JOIN mappings USING (code)
WHERE code IS NOT NULL
GROUP BY domain, code
