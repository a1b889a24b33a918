WITH moments AS (
    SELECT cicid, ingested_at, lead(ingested_at) OVER (PARTITION BY cicid ORDER BY ingested_at) AS valid_to
    FROM (SELECT DISTINCT cicid, ingested_at FROM arrival_records)
)
SELECT v.*, v.ingested_at AS valid_from, m.valid_to, m.valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM arrival_records) AS v
JOIN moments AS m ON m.cicid = v.cicid AND m.ingested_at = v.ingested_at
