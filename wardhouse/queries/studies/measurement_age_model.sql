WITH aged AS (
    SELECT code, unit, number, (start_date - birth_date) / 365.25::DOUBLE AS age
    FROM readings JOIN persons USING (patient) WHERE age IS NOT NULL
), lines AS (
    SELECT code, unit, count(*) AS n, regr_slope(number, age) AS slope, regr_intercept(number, age) AS intercept
    FROM aged GROUP BY code, unit HAVING n >= 30 AND count(DISTINCT age) > 1
)
SELECT lines.*, sqrt(avg(pow(number - intercept - slope * age, 2))) AS rmse
FROM lines JOIN aged USING (code, unit) GROUP BY ALL
