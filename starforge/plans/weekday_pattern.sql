-- Distinct arrivals per mode of travel and weekday (Sunday 1), with the share within the mode.
WITH dated AS (
    SELECT CASE WHEN isnan(i94mode) THEN NULL ELSE CAST(CAST(trunc(i94mode) AS BIGINT) AS VARCHAR) END AS mode_code,
           dayofweek(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER)) + 1 AS day_of_week,
           cicid
    FROM arrival_records
    WHERE arrdate IS NOT NULL AND NOT isnan(arrdate)
), counts AS (
    SELECT mode_code, day_of_week, count(DISTINCT cicid) AS arrivals FROM dated GROUP BY mode_code, day_of_week
)
SELECT mode_code, CAST(day_of_week AS INTEGER) AS day_of_week, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY mode_code) AS share
FROM counts
