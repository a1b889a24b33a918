-- Travellers by visa category and gender, from each record id's latest version.
WITH latest AS (
    SELECT i94visa, gender FROM arrival_records
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY ingested_at DESC, i94visa DESC NULLS LAST, gender DESC NULLS LAST) = 1
), counts AS (
    SELECT CASE WHEN isnan(i94visa) THEN NULL ELSE CAST(CAST(trunc(i94visa) AS BIGINT) AS VARCHAR) END AS visa_category_code,
           gender, count(*) AS arrivals
    FROM latest GROUP BY 1, 2
)
SELECT visa_category_code, gender, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY visa_category_code) AS share
FROM counts
