SELECT
    code, unit, count(*) AS n, count(DISTINCT patient) AS patient_count,
    avg(number) AS mean, stddev_samp(number) AS stddev,
    min(number) AS min_value, median(number) AS median, max(number) AS max_value
FROM readings GROUP BY ALL
