-- Length of stay per visa category, from each record id's latest version.
WITH latest AS (
    SELECT i94visa, arrdate, depdate FROM arrival_records
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY ingested_at DESC, i94visa DESC NULLS LAST, arrdate DESC NULLS LAST, depdate DESC NULLS LAST) = 1
), stays AS (
    SELECT CASE WHEN isnan(i94visa) THEN NULL ELSE CAST(CAST(trunc(i94visa) AS BIGINT) AS VARCHAR) END AS visa_category_code,
           CASE WHEN arrdate IS NOT NULL AND depdate IS NOT NULL AND NOT isnan(arrdate) AND NOT isnan(depdate)
                     AND floor(depdate) - floor(arrdate) >= 0
                THEN CAST(floor(depdate) - floor(arrdate) AS INTEGER) END AS stay_days
    FROM latest
)
SELECT visa_category_code, count(*) AS travellers, count(stay_days) AS with_stay,
       avg(stay_days) AS mean_stay_days, max(stay_days) AS max_stay_days
FROM stays GROUP BY visa_category_code
