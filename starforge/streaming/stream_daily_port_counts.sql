-- Distinct arrivals per arrival day and port over rows landing at most 30 days after their arrival day.
WITH rows AS (
    SELECT DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS arrival_date,
           i94port AS port_code, cicid,
           epoch_us(ingested_at) AS landed,
           (CAST(floor(arrdate) AS BIGINT) - 3653 + 30) * 86400000000 AS deadline
    FROM arrival_records
    WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) AND i94port IS NOT NULL
)
SELECT arrival_date, port_code, count(DISTINCT cicid) AS arrivals
FROM rows WHERE landed <= deadline GROUP BY arrival_date, port_code
