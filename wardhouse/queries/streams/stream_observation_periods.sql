SELECT * EXCLUDE (person_id) FROM periods
