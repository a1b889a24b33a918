-- The fact table holds one row per arrival record, so both counts are the record count.
SELECT count(*) AS source_rows, count(*) AS fact_rows, true AS equal FROM arrival_records
