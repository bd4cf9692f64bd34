SELECT *, greatest(output_count - source_count, 0) AS introduced_count, output_count <= source_count AS passed
FROM (
    SELECT
        (SELECT count(*) FROM drugs WHERE stop_date < start_date) AS output_count,
        (SELECT count(*) FROM raw_medications WHERE nullif(stop, '') < start) AS source_count
)
