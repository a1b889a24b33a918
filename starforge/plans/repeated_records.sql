-- Record ids landed more than once, with their number of distinct versions.
WITH versions AS (
    SELECT *, count(*) AS copies FROM arrival_records GROUP BY ALL
)
SELECT cicid, CAST(sum(copies) AS BIGINT) AS landed_rows, count(*) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM versions GROUP BY cicid HAVING sum(copies) > 1
