-- Rows per landing file, rows landing more than 7 days after their arrival day, and the longest delay.
WITH delays AS (
    SELECT source_file,
           CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate)
                THEN CAST(epoch_us(ingested_at) // 86400000000 - (floor(arrdate) - 3653) AS INTEGER) END AS delay_days
    FROM arrival_records
)
SELECT source_file, count(*) AS landed_rows, count(*) FILTER (WHERE delay_days > 7) AS late_rows,
       max(delay_days) AS max_delay_days
FROM delays GROUP BY source_file
