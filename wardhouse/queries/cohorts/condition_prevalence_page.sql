-- uses: condition_ranking
SELECT *, least((SELECT count(*) FROM condition_ranking), 100) AS total
FROM condition_ranking WHERE position BETWEEN 41 AND 65
