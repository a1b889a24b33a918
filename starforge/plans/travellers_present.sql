WITH days AS (
    SELECT
        cicid, ingested_at, i94addr AS state_code,
        CASE WHEN arrdate BETWEEN -700000 AND 2900000 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INT) END AS arrival,
        CASE WHEN depdate BETWEEN -700000 AND 2900000 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INT) END AS departure
    FROM arrival_records
),
stays AS (
    SELECT * FROM days
    QUALIFY row_number() OVER (
        PARTITION BY cicid
        ORDER BY ingested_at DESC, arrival DESC NULLS LAST, departure DESC NULLS LAST, state_code DESC NULLS LAST
    ) = 1
),
events AS (
    SELECT state_code, arrival AS day, 1 AS arrived, 0 AS departed FROM stays WHERE arrival IS NOT NULL
    UNION ALL
    SELECT state_code, departure, 0, 1 FROM stays WHERE departure >= arrival
),
daily AS (
    SELECT state_code, day, CAST(sum(arrived) AS BIGINT) AS arrived, CAST(sum(departed) AS BIGINT) AS departed
    FROM events GROUP BY state_code, day
)
SELECT *, CAST(sum(arrived - departed) OVER (PARTITION BY state_code ORDER BY day) AS BIGINT) AS present
FROM daily
