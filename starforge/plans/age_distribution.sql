-- Arriving travellers per ten-year age band, each record id counted once with its latest age.
WITH latest AS (
    SELECT i94bir AS age
    FROM arrival_records
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY ingested_at DESC, i94bir DESC NULLS LAST) = 1
), banded AS (
    SELECT CASE WHEN age IS NULL OR isnan(age) OR age < 0 THEN NULL
                ELSE CAST(floor(age / 10) * 10 AS INTEGER) END AS band_start
    FROM latest
)
SELECT CASE WHEN band_start IS NULL THEN 'unknown'
            ELSE CAST(band_start AS VARCHAR) || '-' || CAST(band_start + 9 AS VARCHAR) END AS age_band,
       band_start,
       count(*) AS arrivals,
       count(*) / sum(count(*)) OVER () AS share
FROM banded
GROUP BY band_start
