WITH RECURSIVE papers AS (
    SELECT id, kind, upper(trim(paper, ' ')) AS number
    FROM (SELECT id, unnest([1, 2, 3]) AS kind, unnest([ssn, drivers, passport]) AS paper FROM raw_patients)
    WHERE regexp_matches(paper, '[1-9]')
), links AS (
    SELECT DISTINCT a.id AS reached, b.id AS neighbour FROM papers a JOIN papers b USING (kind, number)
), reach (patient, reached) AS (
    SELECT id, id FROM raw_patients
    UNION
    SELECT patient, neighbour FROM reach JOIN links USING (reached)
)
SELECT patient, min(reached) AS master_patient, count(*) AS cluster_size FROM reach GROUP BY patient
