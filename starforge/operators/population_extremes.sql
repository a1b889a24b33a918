-- The least and the most populous city (city and state), ties to the smaller city, then state.
WITH cities AS (
    SELECT city, state,
           max(CASE WHEN TRY_CAST(total_population AS DOUBLE) = floor(TRY_CAST(total_population AS DOUBLE))
                    THEN CAST(TRY_CAST(total_population AS DOUBLE) AS BIGINT) END) AS total_population
    FROM city_demographics GROUP BY city, state
), valid AS (
    SELECT * FROM cities WHERE total_population IS NOT NULL
)
(SELECT 'smallest' AS extreme, city, state, total_population FROM valid
 ORDER BY total_population, city, state LIMIT 1)
UNION ALL
(SELECT 'largest' AS extreme, city, state, total_population FROM valid
 ORDER BY total_population DESC, city, state LIMIT 1)
