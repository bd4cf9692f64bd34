SELECT
    patient, code, unit, start_date AS measurement_date, number AS value_as_number,
    (number - mean) / spread AS z_score
FROM readings
JOIN (
    SELECT code, unit, avg(number) AS mean, stddev_samp(number) AS spread
    FROM readings GROUP BY code, unit HAVING min(number) < max(number)
) USING (code, unit)
WHERE abs(z_score) > 4
