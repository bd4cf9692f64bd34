-- The raw columns that a build reads as dates.
SELECT * FROM (VALUES
    ('patients', ['birthdate', 'deathdate']),
    ('encounters', ['start', 'stop']),
    ('conditions', ['start', 'stop']),
    ('medications', ['start', 'stop']),
    ('procedures', ['start']),
    ('observations', ['date'])) t (table_name, column_names)
