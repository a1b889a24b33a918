-- City figures counted once per city, then summed and averaged per state code.
WITH cities AS (
    SELECT city, state_code,
           max(TRY_CAST(total_population AS DOUBLE)) AS total_population,
           max(TRY_CAST(male_population AS DOUBLE)) AS male_population,
           max(TRY_CAST(female_population AS DOUBLE)) AS female_population,
           max(TRY_CAST(number_of_veterans AS DOUBLE)) AS number_of_veterans,
           max(TRY_CAST(foreign_born AS DOUBLE)) AS foreign_born,
           max(TRY_CAST(median_age AS DOUBLE)) AS median_age,
           max(TRY_CAST(average_household_size AS DOUBLE)) AS average_household_size
    FROM city_demographics GROUP BY city, state_code
)
SELECT state_code,
       CAST(sum(total_population) AS BIGINT) AS total_population,
       CAST(sum(male_population) AS BIGINT) AS male_population,
       CAST(sum(female_population) AS BIGINT) AS female_population,
       CAST(sum(number_of_veterans) AS BIGINT) AS number_of_veterans,
       CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
       CAST(avg(median_age) AS FLOAT) AS median_age,
       CAST(avg(average_household_size) AS FLOAT) AS average_household_size
FROM cities GROUP BY state_code
