-- uses: partner_records, date_columns
WITH dated AS (
    SELECT
        table_name, record,
        list_transform(column_names, lambda name: record[name]) AS texts,
        list_transform(texts, lambda text: TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\d') AS DATE)) AS days
    FROM partner_records JOIN date_columns USING (table_name)
), sound AS (
    SELECT table_name, record, days FROM dated WHERE list_count(texts) = list_count(days)
), keyed AS (
    FROM (
        SELECT DISTINCT
            table_name, record['id'] AS id, record['patient'] AS patient, days,
            list_transform(
                if(table_name = 'patients',
                    ['birthdate', 'deathdate', 'ssn', 'drivers', 'passport', 'first_name', 'last_name',
                        'marital', 'race', 'ethnicity', 'gender', 'address', 'city', 'zip'],
                    ['start', 'stop', 'organization', 'encounterclass', 'total_claim_cost']),
                lambda name: record[name]) AS content
        FROM sound WHERE table_name IN ('patients', 'encounters') AND record['id'] IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY table_name, id) = 1
), new_persons AS (
    SELECT id AS patient, days FROM keyed ANTI JOIN raw_patients USING (id) WHERE table_name = 'patients'
), everyone AS (
    SELECT patient FROM persons UNION ALL SELECT patient FROM new_persons
), merged_visits AS (
    SELECT encounter, patient, start_date, end_date, false AS added FROM visits
    UNION ALL
    SELECT id, patient, days[1], coalesce(days[2], days[1]), true
    FROM keyed SEMI JOIN everyone USING (patient)
    WHERE table_name = 'encounters' AND id NOT IN (SELECT id FROM raw_encounters)
), merged_periods AS (
    SELECT patient, min(start_date) AS first_day, max(end_date) AS last_day, bool_and(added) AS added
    FROM merged_visits GROUP BY ALL
), merged_events AS (
    SELECT domain, patient, visit_occurrence_id IS NOT NULL AS linked, start_date, code, false AS added
    FROM domain_events
    UNION ALL
    SELECT
        CASE table_name
            WHEN 'conditions' THEN 'condition_occurrence'
            WHEN 'medications' THEN 'drug_exposure'
            WHEN 'procedures' THEN 'procedure_occurrence'
            WHEN 'observations' THEN CASE WHEN lower(record['type']) = 'numeric' THEN 'measurement'
                WHEN record['type'] IS NOT NULL THEN 'observation' END END,
        record['patient'], record['encounter'] IN (SELECT encounter FROM merged_visits), days[1],
        record['code'], true
    FROM sound WHERE record['patient'] IN (FROM everyone)
), merged (table_name, patient, linked, day, added, changed, target) AS (
    SELECT domain, patient, linked, start_date, added, false, target
    FROM merged_events LEFT JOIN mappings USING (code)
    UNION ALL SELECT 'person', patient, false, birth_date, false, false, NULL FROM persons
    UNION ALL SELECT 'person', patient, false, days[1], true, false, NULL FROM new_persons
    UNION ALL SELECT 'death', patient, false, death_date, false, false, NULL FROM persons
        WHERE death_date IS NOT NULL
    UNION ALL SELECT 'death', patient, false, days[2], true, false, NULL FROM new_persons
        WHERE days[2] IS NOT NULL
    UNION ALL SELECT 'visit_occurrence', patient, true, start_date, added, false, NULL FROM merged_visits
    UNION ALL SELECT 'observation_period', patient, false, first_day, added,
        NOT added AND (first_day IS DISTINCT FROM period_start OR last_day IS DISTINCT FROM period_end), NULL
    FROM merged_periods LEFT JOIN periods USING (patient)
)
SELECT
    table_name,
    count(patient) AS row_count,
    count(DISTINCT patient) AS person_count,
    count(*) FILTER (linked) AS linked_count,
    min(day) AS first_date,
    max(day) AS last_date,
    count(*) FILTER (added) AS added_count,
    count(*) FILTER (changed) AS changed_count,
    CASE WHEN table_name IN (FROM domains) THEN count(target) END AS mapped_count,
    (SELECT count(*) FROM source_to_concept_map) AS map_row_count
FROM (
    SELECT unnest(['person', 'death', 'visit_occurrence', 'observation_period']) AS table_name
    UNION ALL FROM domains
)
LEFT JOIN merged USING (table_name)
GROUP BY table_name
