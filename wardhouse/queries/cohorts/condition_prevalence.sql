-- uses: condition_ranking
FROM condition_ranking WHERE position <= 10
