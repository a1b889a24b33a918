-- Travellers who left after, or are still present past, their admitted date, per class of admission.
WITH latest AS (
    SELECT visatype, dtaddto, depdate FROM arrival_records
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY ingested_at DESC, visatype DESC NULLS LAST, dtaddto DESC NULLS LAST, depdate DESC NULLS LAST) = 1
), dated AS (
    SELECT visatype,
           CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS limit_date,
           CASE WHEN depdate IS NOT NULL AND NOT isnan(depdate)
                THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure
    FROM latest
)
SELECT visatype, count(*) AS travellers, count(limit_date) AS with_limit,
       count(*) FILTER (WHERE departure > limit_date) AS departed_late,
       count(*) FILTER (WHERE departure IS NULL AND limit_date < DATE '2017-04-30') AS open_past_limit
FROM dated GROUP BY visatype
